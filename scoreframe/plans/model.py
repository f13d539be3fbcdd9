"""The persisted risk model: boosted trees and the preprocessor they were trained with."""

from __future__ import annotations

from dataclasses import dataclass

from scoreframe.learning.boosting import BoostedTrees
from scoreframe.learning.explanations import Explainer
from scoreframe.learning.trees import read_tree_nodes
from scoreframe.learning.validation import LEAF_ROWS_TABLE, TREES_DIR, load_fit
from scoreframe.plans.preparation import Preprocessor
from scoreframe.sources.outputs import VersionedOutput, OutputVersion

MODEL_DIR = "model"
"""Subdirectory of a run's output folder that stores its models."""


@dataclass(frozen=True)
class RiskModel:
    """The model artifacts needed for batch, request and streaming scoring."""

    preparation: Preprocessor
    trees: BoostedTrees
    saved: OutputVersion

    @classmethod
    def load(cls, output: VersionedOutput) -> RiskModel:
        """Read the model last published in ``output``; parts that don't belong together are an error."""
        published_version = output.current()
        preprocessor = Preprocessor.read_from(published_version)
        trees_version = OutputVersion.open(
            output.folder / published_version.facts["trees"]
        )
        if (
            trees_version.facts["identity"] != published_version.facts["identity"]
            or trees_version.facts["feature_names"] != preprocessor.contract.columns
        ):
            raise ValueError(
                f"The model and the feature names in {output.path} don't belong together."
            )
        return cls(preprocessor, load_fit(trees_version).trees, trees_version)

    def explainer(self) -> Explainer:
        """Load an explainer that decomposes this model's scores into feature contributions."""
        nodes = read_tree_nodes(self.saved.folder.spark, self.saved.path_of(TREES_DIR))
        return Explainer.of(
            nodes, self.saved.read(LEAF_ROWS_TABLE), self.trees.learning_rate
        )


def publish_model(
    preprocessor: Preprocessor, trees_version: OutputVersion, output: VersionedOutput
) -> None:
    """Publish the preprocessor and ``trees_version``, saved under ``output``, as the current scoring model."""
    trees_path = trees_version.folder.path.removeprefix(f"{output.path}/")
    preprocessor.save(
        output, trees=trees_path, identity=trees_version.facts["identity"]
    )
