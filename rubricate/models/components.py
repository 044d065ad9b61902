"""Connected components of each assignment's review graph."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.keys import ASSIGNMENT
from rubricate.models.fitting import fit_by_group, factorize_keys
from rubricate.operators.graph import contract_to_stars, union_edges
from rubricate.operators.skew import lookup

SCHEMA = (
    "course_id BIGINT, assignment_id BIGINT, person_id BIGINT, component_id BIGINT, "
    "component_size BIGINT"
)

_PERSON_KEYS = [*ASSIGNMENT, "person_id"]


def review_components(reviews: DataFrame) -> DataFrame:
    """Return the ID (lowest person ID) and size of each participant's connected component.

    Reviews are first deduplicated into distinct edges, so an assessor or submission with any number
    of reviews adds at most one row per classmate to the task that processes the assignment.
    """
    # greatest() and least() skip nulls, so a person with no counterpart gets a self-loop.
    links = reviews.select(
        *ASSIGNMENT,
        F.greatest("assessor_id", "user_id").alias("high"),
        F.least("assessor_id", "user_id").alias("low"),
    )
    return fit_by_group(
        links.dropna().distinct(),
        ASSIGNMENT,
        _find_components_local,
        _on_cluster,
        SCHEMA,
    )


def _find_components_local(links: pd.DataFrame) -> pd.DataFrame:
    endpoints = links.melt(ASSIGNMENT, ["high", "low"], value_name="person_id")
    person_idx, people = factorize_keys(endpoints, _PERSON_KEYS)
    src_idx, dst_idx = person_idx.reshape(2, -1)
    root_idx = union_edges(np.arange(len(people)), src_idx, dst_idx)
    person_ids = people["person_id"].to_numpy()
    return people.assign(
        component_id=person_ids[root_idx],
        component_size=np.bincount(root_idx)[root_idx],
    )


def _on_cluster(links: DataFrame) -> DataFrame:
    star_edges = contract_to_stars(
        links.where(F.col("high") != F.col("low")), ASSIGNMENT
    )
    people = links.select(
        *ASSIGNMENT, F.explode(F.array("high", "low")).alias("person_id")
    )
    members = (
        people.distinct()
        .join(star_edges.withColumnRenamed("high", "person_id"), _PERSON_KEYS, "left")
        .select(*_PERSON_KEYS, F.coalesce("low", "person_id").alias("component_id"))
    )
    component_keys = [*ASSIGNMENT, "component_id"]
    component_sizes = members.groupBy(*component_keys).agg(
        F.count("*").alias("component_size")
    )
    return lookup(members, component_sizes, component_keys)
