"""The community's integer two-means, computed exactly and distributed.

Definition.  Points are users with four integer features whose sum is the
``score``.  The distance from a user to a centre is ``|user score - centre
score|``, so opposite feature differences cancel.  Round 0 puts a user in
cluster 1 if it is strictly nearer seed 1 than seed 2, else in cluster 2.  Each
round ``r = 1 .. max_iter`` then computes each cluster's centre, per feature the
members' sum divided by their count truncated toward zero, and moves a user to
the other cluster only if that centre is strictly nearer (all users against
the same centres).  An empty cluster whose centre is due is an error.

Execution.  Distances depend on the score alone, so users with equal scores
always share a cluster.  The features are therefore reduced once to one row per
distinct score (count and four feature sums), coalesced to as many partitions
as its row count needs, checkpointed under the shared checkpoint directory and
cached; it stays a distributed table.  Each round is one aggregate over that table which returns
two rows to the driver.  An assignment is fully described
by a three-number state: the two centre scores it was made against and the
cluster that owns their exact midpoint (the only score that can tie).  The
state sequence is deterministic, so the loop stops as soon as a round moves
nobody (a fixed point) or a state repeats (a cycle), and the state of round
``max_iter`` is read off the period instead of running every round.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import truncated_div
from podium.operators.features import FEATURE_COLUMNS
from podium.operators.sampling import SEED_DRAWS, Seeds, seeds_from_candidates
from podium.session import checkpoint_root
from podium.functions import sample_key

DEFAULT_ROUNDS = 1000

# Rows of the cached score reduction per partition.  Each round is one small
# aggregate over that table, so it should run as few tasks as the table's size
# needs, not one per shuffle partition of the reduction.
ROWS_PER_ROUND_TASK = 500_000

CENTRE_SCHEMA = (
    "cluster int, vote_ratio bigint, post_ratio bigint, question_ratio bigint, "
    "answer_ratio bigint, score bigint, size bigint"
)


class EmptyCluster(ValueError):
    """Raised when a cluster has no members at the moment its centre is due."""


@dataclass(frozen=True)
class State:
    """An assignment: nearer of ``centre_1`` and ``centre_2``, ties to ``tie_cluster``."""

    centre_1: int
    centre_2: int
    tie_cluster: int | None

    def cluster_of(self, score: int) -> int | None:
        d1, d2 = abs(score - self.centre_1), abs(score - self.centre_2)
        if d1 < d2:
            return 1
        if d2 < d1:
            return 2
        return self.tie_cluster

    def cluster_column(self, score: Column) -> Column:
        d1 = F.abs(score - F.lit(self.centre_1))
        d2 = F.abs(score - F.lit(self.centre_2))
        tie = self.tie_cluster if self.tie_cluster is not None else 2
        return F.when(d1 < d2, F.lit(1)).when(d2 < d1, F.lit(2)).otherwise(F.lit(tie))


def initial_state(seeds: Seeds) -> State:
    """Round 0: nearer seed, ties going to cluster 2."""
    return State(seeds.score_1, seeds.score_2, 2)


def next_state(previous: State, score_1: int, score_2: int) -> State:
    """The assignment after reassigning ``previous`` against new centre scores.

    If the two centres have equal scores every user ties and nobody moves.
    Otherwise only a user exactly at the midpoint can tie, and it keeps the
    cluster ``previous`` gives it.
    """
    if score_1 == score_2:
        return previous
    total = score_1 + score_2
    tie = previous.cluster_of(total // 2) if total % 2 == 0 else None
    return State(score_1, score_2, tie)


@dataclass(frozen=True)
class Centre:
    cluster: int
    vote_ratio: int
    post_ratio: int
    question_ratio: int
    answer_ratio: int

    @property
    def score(self) -> int:
        return self.vote_ratio + self.post_ratio + self.question_ratio + self.answer_ratio


@dataclass
class RoundStats:
    """What one aggregate over an assignment returns."""

    sizes: dict[int, int]
    centres: dict[int, Centre]
    moved: int


def reduce_by_score(features: DataFrame, draws: tuple[int, int] = SEED_DRAWS) -> DataFrame:
    """One row per distinct score: member count, the four feature sums, and the
    first user of each seed draw (so the seeds need no second pass)."""

    def first(draw: int) -> Column:
        return F.min(F.struct(sample_key(draw, "user_id").alias("key"), F.col("user_id")))

    return features.groupBy("score").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"sum_{c}") for c in FEATURE_COLUMNS],
        first(draws[0]).alias("first_1"),
        first(draws[1]).alias("first_2"),
    )


def users_digest(reduced: DataFrame) -> str:
    """A digest of the clustered users' scores and features, whatever their order."""
    row = F.xxhash64("score", "n", *[f"sum_{c}" for c in FEATURE_COLUMNS], "first_1", "first_2")
    count, total = reduced.agg(F.count(F.lit(1)), F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0))).first()
    return f"{count}:{total}"


def round_stats(reduced: DataFrame, state: State, previous: State | None) -> RoundStats:
    """Sizes and truncated-mean centres of ``state``'s assignment, and how many
    users it moved relative to ``previous``."""
    cluster = state.cluster_column(F.col("score"))
    if previous is None:
        moved = F.lit(0).cast("bigint")
    else:
        moved = F.when(cluster != previous.cluster_column(F.col("score")), F.col("n")).otherwise(
            F.lit(0)
        )
    per_cluster = reduced.select(
        cluster.alias("cluster"), "n", moved.alias("moved"),
        *[f"sum_{c}" for c in FEATURE_COLUMNS],
    ).groupBy("cluster").agg(
        F.sum("n").alias("size"),
        F.sum("moved").alias("moved"),
        *[truncated_div(F.sum(f"sum_{c}"), F.sum("n")).alias(c) for c in FEATURE_COLUMNS],
    )
    rows = per_cluster.collect()
    sizes = {r["cluster"]: r["size"] for r in rows}
    centres = {
        r["cluster"]: Centre(r["cluster"], *[r[c] for c in FEATURE_COLUMNS]) for r in rows
    }
    return RoundStats(sizes, centres, sum(r["moved"] for r in rows))


@dataclass
class TwoMeansFit:
    """Outcome of the two-means after ``rounds`` rounds."""

    features: DataFrame
    seeds: Seeds | None
    rounds: int
    state: State
    centres: dict[int, Centre]
    sizes: dict[int, int]
    stable_round: int | None
    history: list[State] = field(default_factory=list)

    def assignments(self) -> DataFrame:
        """``user_id, score, cluster`` after the last round."""
        return self.features.select(
            "user_id", "score", self.state.cluster_column(F.col("score")).alias("cluster")
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the final ``cluster`` to any DataFrame with a ``score`` column."""
        return df.withColumn("cluster", self.state.cluster_column(F.col("score")))

    def summary(self, spark: SparkSession) -> DataFrame:
        """Two rows: each cluster's last centre, its score and its final size."""
        rows = []
        for cluster in (1, 2):
            c = self.centres[cluster]
            rows.append((cluster, c.vote_ratio, c.post_ratio, c.question_ratio,
                         c.answer_ratio, c.score, self.sizes.get(cluster, 0)))
        return spark.createDataFrame(rows, CENTRE_SCHEMA)

    def good_cluster(self) -> int:
        """The cluster whose centre score is higher; cluster 1 if they are equal."""
        return 1 if self.centres[1].score >= self.centres[2].score else 2

    def labels(self, spark: SparkSession) -> DataFrame:
        good = self.good_cluster()
        return spark.createDataFrame(
            [(1, "Good" if good == 1 else "Bad"), (2, "Good" if good == 2 else "Bad")],
            "cluster int, label string",
        )

    def label_column(self) -> Column:
        good = self.good_cluster()
        cluster = self.state.cluster_column(F.col("score"))
        return F.when(cluster == F.lit(good), F.lit("Good")).otherwise(F.lit("Bad"))


class RoundLog:
    """Where a run records each finished round so that a stopped run can resume."""

    def open_for(self, users: str) -> None:
        """Tie the log to the users clustered, named by a digest; a log of others is refused."""
        raise NotImplementedError

    def save(self, round_no: int, state: State, centres: dict[int, Centre] | None) -> None:
        raise NotImplementedError

    def latest(self) -> tuple[int, State, dict[int, Centre] | None] | None:
        raise NotImplementedError


class StopAfterRound(RuntimeError):
    """Raised by a run that was told to stop once a given round was saved."""

    def __init__(self, round_no: int):
        super().__init__(f"two-means stopped after round {round_no}")
        self.round_no = round_no


def fit_two_means(
    features: DataFrame,
    seeds: Seeds | None = None,
    max_iter: int = DEFAULT_ROUNDS,
    round_log: RoundLog | None = None,
    stop_after_round: int | None = None,
) -> TwoMeansFit:
    """Run the two-means on ``features`` (``user_id``, the four features, ``score``).

    With a ``round_log`` every finished round is saved and a run whose log holds
    rounds continues from the latest one.  ``stop_after_round`` ends the run
    (raising ``StopAfterRound``) once that round is saved, for runs split over
    several sessions.
    """
    feats = features.select("user_id", *FEATURE_COLUMNS, "score")
    table = round_table(reduce_by_score(feats))
    try:
        return _fit(feats, table, seeds, max_iter, round_log, stop_after_round)
    finally:
        table.unpersist()


def round_table(reduced: DataFrame) -> DataFrame:
    """The score reduction as the rounds read it: coalesced to as many partitions
    as its row count needs, checkpointed under the shared checkpoint directory
    (so a lost executor re-reads it instead of recomputing the features), and
    cached.  The caller unpersists the result."""
    checkpoint_root(reduced.sparkSession)
    cached = reduced.persist()
    try:
        tasks = max(1, -(-cached.count() // ROWS_PER_ROUND_TASK))
        sized = cached.coalesce(tasks) if cached.rdd.getNumPartitions() > tasks else cached
        saved = sized.checkpoint(eager=True)
    finally:
        cached.unpersist()
    return saved.persist()


def _fit(feats, reduced, seeds, max_iter, round_log, stop_after_round) -> TwoMeansFit:
    if round_log is not None:
        round_log.open_for(users_digest(reduced))
    resumed = round_log.latest() if round_log is not None else None
    if resumed is not None:
        start, state, start_centres = resumed
    else:
        if seeds is None:
            seeds = seeds_from_candidates(reduced)
        start, state, start_centres = 0, initial_state(seeds), None
        if round_log is not None:
            round_log.save(0, state, None)
    if stop_after_round is not None and start >= stop_after_round:
        raise StopAfterRound(start)

    states: list[State] = [state]              # states[i]: assignment after round start+i
    centres: list[dict[int, Centre] | None] = [start_centres]  # centres of round start+i
    sizes: list[dict[int, int]] = []           # sizes[i]: cluster sizes of states[i]
    seen = {state: 0}
    stable_round = None
    i = 0
    final_index = None
    while True:
        stats = round_stats(reduced, states[i], states[i - 1] if i >= 1 else None)
        sizes.append(stats.sizes)
        if i >= 1 and stats.moved == 0:
            stable_round = start + i
            final_index = ("fixed", i)
            break
        if start + i == max_iter:
            final_index = ("last", i)
            break
        for cluster in (1, 2):
            if stats.sizes.get(cluster, 0) == 0:
                raise EmptyCluster(
                    f"cluster {cluster} is empty when its centre is due in round {start + i + 1}"
                )
        new_centres = stats.centres
        new_state = next_state(states[i], new_centres[1].score, new_centres[2].score)
        i += 1
        states.append(new_state)
        centres.append(new_centres)
        if round_log is not None:
            round_log.save(start + i, new_state, new_centres)
        if stop_after_round is not None and start + i >= stop_after_round:
            raise StopAfterRound(start + i)
        if new_state in seen:
            first = seen[new_state]
            period = i - first
            if period == 1:
                stable_round = start + i
            final_index = ("cycle", first, period)
            break
        seen[new_state] = i

    last = max_iter - start
    if final_index[0] == "fixed":
        k = final_index[1]
        state_idx, centre_idx, size_idx = k, k, k
    elif final_index[0] == "last":
        k = final_index[1]
        state_idx, centre_idx, size_idx = k, k, k
    else:
        _, first, period = final_index

        def fold(index: int) -> int:
            return index if index < first else first + (index - first) % period

        state_idx = size_idx = fold(last)
        centre_idx = fold(last - 1) + 1
    final_centres = centres[centre_idx]
    if final_centres is None:
        raise EmptyCluster("no round was run, so there are no centres to report")
    return TwoMeansFit(
        features=feats,
        seeds=seeds,
        rounds=max_iter,
        state=states[state_idx],
        centres=final_centres,
        sizes=sizes[size_idx],
        stable_round=stable_round if stable_round is not None and stable_round <= max_iter
        else None,
        history=states,
    )


# Single steps, for inspecting the start of a run.


def distance_to_seeds(features: DataFrame, seeds: Seeds) -> DataFrame:
    """``user_id, d1, d2``: distances of each user's score to the two seed scores."""
    return features.select(
        "user_id",
        F.abs(F.col("score") - F.lit(seeds.score_1)).alias("d1"),
        F.abs(F.col("score") - F.lit(seeds.score_2)).alias("d2"),
    )


def assign_initial(features: DataFrame, seeds: Seeds) -> DataFrame:
    """``user_id, cluster`` of round 0: nearer seed, ties to cluster 2."""
    return features.select(
        "user_id", initial_state(seeds).cluster_column(F.col("score")).alias("cluster")
    )


def cluster_centroids(spark: SparkSession, assigned: DataFrame) -> DataFrame:
    """Per cluster, the truncated mean of each feature, their sum and the size.

    ``assigned`` carries ``cluster`` and the four features.  Raises
    ``EmptyCluster`` unless both clusters have members.
    """
    rows = assigned.groupBy("cluster").agg(
        *[truncated_div(F.sum(c), F.count(F.lit(1))).alias(c) for c in FEATURE_COLUMNS],
        F.count(F.lit(1)).alias("size"),
    ).collect()
    by_cluster = {r["cluster"]: r for r in rows}
    for cluster in (1, 2):
        if cluster not in by_cluster:
            raise EmptyCluster(f"cluster {cluster} has no members, so it has no centre")
    out = []
    for cluster in (1, 2):
        r = by_cluster[cluster]
        values = [r[c] for c in FEATURE_COLUMNS]
        out.append((cluster, *values, sum(values), r["size"]))
    return spark.createDataFrame(out, CENTRE_SCHEMA)


def reassign(assigned: DataFrame, score_1: int, score_2: int) -> DataFrame:
    """Move each user to the other cluster only if its centre is strictly nearer."""
    d1 = F.abs(F.col("score") - F.lit(score_1))
    d2 = F.abs(F.col("score") - F.lit(score_2))
    return assigned.withColumn(
        "cluster", F.when(d1 < d2, F.lit(1)).when(d2 < d1, F.lit(2)).otherwise(F.col("cluster"))
    )
