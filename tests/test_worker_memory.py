"""Workers reuse allocated memory across training passes."""

import multiprocessing
import resource
from concurrent.futures import ProcessPoolExecutor

import numpy as np

from scoreframe.learning import forests

BLOCKS, BLOCK_BYTES = 10, 2_000_000


def pages_fetched_by_a_later_pass():
    stump, _ = forests._flatten_trees([forests._Node()], 0)
    batch = {
        "label": np.ones(1),
        "copies": np.ones(1),
        "log_odds": np.zeros(1),
        "held_out": True,
    }
    forests.advanced(stump, 0.1, batch | {"bins": np.zeros((1, 1), np.uint8)})
    for _ in range(3):
        faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
        blocks = [np.ones(BLOCK_BYTES, np.uint8) for _ in range(BLOCKS)]
        blocks.clear()
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before


def test_later_pass_causes_few_page_faults():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        page_faults = pool.submit(pages_fetched_by_a_later_pass).result()
    assert page_faults * resource.getpagesize() < BLOCK_BYTES
