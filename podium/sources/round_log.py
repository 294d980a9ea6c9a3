"""A saved log of two-means rounds, so that a stopped run can resume.

Each finished round appends one JSON record: the round number, the state (the
two centre scores and the midpoint's cluster) and the centres computed in that
round.  A round whose record was not written when the run stopped is simply run
again.  Every record names the users clustered by a digest, so that a log is
never continued with others.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from podium.operators.features import FEATURE_COLUMNS
from podium.operators.two_means import Centre, RoundLog, State
from podium.sources.logs import append_record, read_if_present

ROUND_SCHEMA = (
    "users string, round int, centre_1 bigint, centre_2 bigint, tie_cluster int, "
    + ", ".join(f"c{k}_{c} bigint" for k in (1, 2) for c in FEATURE_COLUMNS)
)


class TableRoundLog(RoundLog):
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = root.rstrip("/")
        self.users = None

    def open_for(self, users: str) -> None:
        log = read_if_present(self.spark, self.path, ROUND_SCHEMA)
        if log.where(~F.col("users").eqNullSafe(users)).limit(1).count():
            raise ValueError(f"the rounds saved under {self.path} belong to other users; start a new log")
        self.users = users

    def save(self, round_no: int, state: State, centres: dict[int, Centre] | None) -> None:
        values = [self.users, round_no, state.centre_1, state.centre_2, state.tie_cluster]
        for k in (1, 2):
            for c in FEATURE_COLUMNS:
                values.append(getattr(centres[k], c) if centres else None)
        append_record(self.spark, self.path, ROUND_SCHEMA, tuple(values))

    def latest(self) -> tuple[int, State, dict[int, Centre] | None] | None:
        log = read_if_present(self.spark, self.path, ROUND_SCHEMA)
        rows = log.orderBy(F.col("round").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        state = State(r["centre_1"], r["centre_2"], r["tie_cluster"])
        centres = None
        if r["c1_vote_ratio"] is not None:
            centres = {
                k: Centre(k, *[r[f"c{k}_{c}"] for c in FEATURE_COLUMNS]) for k in (1, 2)
            }
        return r["round"], state, centres
