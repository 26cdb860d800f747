"""Estimate members' one-dimensional ideal points from roll-call votes.

A separate axis is first fitted to each committee's ballots. The sign of an axis is arbitrary, so the
axes are then aligned using the members that committees share. Only the alignment iterates across
the cluster, and it shuffles one row per seat rather than one per ballot.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import materialize
from escrutinio.operators.assembly import NO, YES
from escrutinio.operators.components import connected_components
from escrutinio.operators.groups import join_summary, with_group_totals

log = logging.getLogger(__name__)

_TOLERANCE, _MAX_POWER_ITERATIONS = 1e-5, 1_000
# `pull` is a seat's weighted position: its position on its `axis` times its ballot count.
_SEAT_SCHEMA = (
    "axis string, convencional string, n_ballots bigint, pull double, settled boolean"
)


def _fit_committee_axis(ballots: pa.Table) -> pa.Table:
    """Estimate one committee's seat positions along the principal axis of its votes, using power iteration."""
    names, calls = (
        ballots[column].combine_chunks().dictionary_encode()
        for column in ("convencional", "votacion_id")
    )
    member_idx = names.indices.to_numpy()
    call_idx = calls.indices.to_numpy()
    vote = ballots["vote"].to_numpy()
    centred_vote = (
        vote - (np.bincount(call_idx, vote) / np.bincount(call_idx))[call_idx]
    )
    n_ballots = np.bincount(member_idx)
    position = np.bincount(member_idx, ballots["start"].to_numpy()) / n_ballots
    for _ in range(_MAX_POWER_ITERATIONS):
        slope = np.bincount(call_idx, position[member_idx] * centred_vote)[call_idx]
        prev_position = position
        position = np.bincount(member_idx, slope * centred_vote) / (
            np.bincount(member_idx, np.abs(slope)) + 1e-6
        )
        if converged := np.abs(position - prev_position).max() < _TOLERANCE:
            break
    axis, converged = (
        pa.repeat(value, len(position))
        for value in (ballots["comision_id"][0], converged)
    )
    columns = [axis, names.dictionary, n_ballots, position * n_ballots, converged]
    return pa.table(columns, ["axis", "convencional", "n_ballots", "pull", "settled"])


def _strongest_axis_links(seats: DataFrame) -> DataFrame:
    """For each `axis` with shared members, find the most strongly linked `other` and whether their signs `agree`.

    Each of a member's seats is linked only to their seat with the largest absolute `pull`, not to all the others.
    """
    seats = with_group_totals(
        seats, ["convencional"], main=F.max(F.struct(F.abs("pull"), "axis", "pull"))
    )
    link_weight = F.expr("cast(pull * main.pull AS decimal(28, 6))")
    symmetric_pairs = F.expr("stack(2, axis, main.axis, main.axis, axis)").alias(
        "axis", "other"
    )
    links = seats.filter("axis != main.axis").select(
        symmetric_pairs, link_weight.alias("evidence")
    )
    links = (
        links.groupBy("axis", "other")
        .agg(F.sum("evidence").alias("evidence"))
        .filter("evidence != 0")
    )
    strongest = links.groupBy("axis").agg(
        F.max(F.struct(F.abs("evidence"), "other", "evidence")).alias("best")
    )
    return materialize(
        strongest.selectExpr("axis", "best.other", "best.evidence > 0 AS agree")
    )


def _merge_axes(seats: DataFrame, links: DataFrame) -> DataFrame:
    """Align and merge linked axes by connecting the endpoints (`+axis`, `-axis`) that share a direction."""
    edges = links.withColumn("end", F.expr("explode(array('+', '-'))"))
    edges = edges.selectExpr(
        "end || axis AS own", "if(agree = (end = '+'), '+', '-') || other AS other"
    )
    # The merged axis takes its name and sign from the smallest endpoint, which is always a `+` endpoint.
    endpoints = connected_components(edges).groupBy(
        F.expr("substr(node, 2)").alias("axis")
    )
    alignments = endpoints.agg(
        F.min("component").alias("common"),
        F.expr("min_by(node LIKE '-%', component) AS turn"),
    )
    grouped_seats = join_summary(seats, alignments, ["axis"], "left").groupBy(
        F.expr("coalesce(substr(common, 2), axis)").alias("axis"), "convencional"
    )
    weighted_position = F.round(F.expr("sum(if(turn, -pull, pull))"), 9)
    return materialize(
        grouped_seats.agg(
            F.sum("n_ballots").alias("n_ballots"), weighted_position.alias("pull")
        )
    )


def estimate_ideal_points(ballots: DataFrame, seed: int = 1) -> DataFrame:
    """Return the `position`, between -1 and 1, and `n_ballots` of each `convencional` who voted `Si` or `No`.

    A committee's ballots come from one document, which bounds per-task memory. Each iteration merges every
    axis with its most strongly linked axis, at least halving the number of linked axes, until no links remain.
    """
    votes = ballots.filter(F.col("opcion").isin(YES, NO)).select(
        "comision_id",
        "votacion_id",
        "convencional",
        F.when(F.col("opcion") == YES, 1.0).otherwise(-1.0).alias("vote"),
        (F.xxhash64("convencional", F.lit(seed)) / 2.0**63).alias("start"),
    )
    seats = materialize(
        votes.groupBy("comision_id").applyInArrow(_fit_committee_axis, _SEAT_SCHEMA)
    )
    if unconverged := seats.filter("NOT settled").first():
        log.warning(
            "The axes of some committees, such as %s, have not converged",
            unconverged.axis,
        )
    while not (links := _strongest_axis_links(seats)).isEmpty():
        seats = _merge_axes(seats, links)
    # Rounding removes floating-point differences caused by summation order, so a given seed is reproducible.
    position = F.round(F.sum("pull") / F.sum("n_ballots"), 6)
    return seats.groupBy("convencional").agg(
        F.sum("n_ballots").alias("n_ballots"), position.alias("position")
    )
