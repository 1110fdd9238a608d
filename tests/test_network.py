"""Tests comparing the graph jobs with in-memory reference implementations."""

import itertools
from collections import Counter

import numpy as np
import pytest

from reelbook import Catalogue
from reelbook.network import centrality
from tests.support import (
    assert_same_rows,
    items,
    read_rows,
    write_tables,
)


def read_crews(data_dir):
    return [
        items(row["directors"], row["writers"])
        for row in read_rows(data_dir, "title_crew")
    ]


def compute_edge_weights(data_dir):
    """Count the shared titles for each ordered pair of people."""
    return Counter(
        pair
        for crew in read_crews(data_dir)
        for pair in itertools.permutations(crew, 2)
    )


def write_crews(data_dir, crews):
    rows = [(f"tt{i}", ",".join(crew), None) for i, crew in enumerate(crews)]
    return write_tables(data_dir, title_crew=rows, title_basics=[])


def modularity(weights, community_by_node):
    total_weight = sum(weights.values())
    internal_weight, volumes = 0, Counter()
    for (src, dst), weight in weights.items():
        volumes[community_by_node[src]] += weight
        internal_weight += weight * (community_by_node[src] == community_by_node[dst])
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def test_collaboration_distance_traverses_full_path_from_given_source(spark, tmp_path):
    people = [f"nm{i}" for i in range(25)]
    data_dir = write_crews(tmp_path, [*itertools.pairwise(people), ["alone"]])
    distances_df = centrality.collaboration_distance(
        Catalogue.read(spark, data_dir), source_id="nm0"
    )
    expected = [(person, "nm0", hops) for hops, person in enumerate(people)]
    assert_same_rows(distances_df, [*expected, ("alone", "nm0", None)])
