"""CLI entry point for ``python -m scoreframe`` and ``spark-submit``."""

from scoreframe.cli import main

if __name__ == "__main__":
    main()
