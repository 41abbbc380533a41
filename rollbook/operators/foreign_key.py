"""A many-to-one inner join of two changelogs, producing the final result and every intermediate update.

Each child record references a parent. Processed one record at a time, the join behaves as follows.

- A child record, even a stale one, emits its key's current record joined to that record's parent. If
  the parent is unknown, it emits a delete if the child was joined just before, and otherwise nothing.
- A parent record, even a stale one, emits every child that currently references it.
- State never expires, so a parent remains known once it has been seen.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from rollbook import settings
from rollbook.operators.joins import range_join
from rollbook.operators.skew import HotKeys, KeyFilter, is_small, key_hash
from rollbook.operators.tables import (
    VERSION_SQL,
    get_latest_records,
    latest,
    table_changelog,
)
from rollbook.operators.timeline import Timeline, max_before, sum_before
from rollbook.workspace import row_bound, stage


@dataclass(frozen=True, eq=False)
class ForeignKeyJoin:
    """Joins two changelogs on `parent_key`. Their `arrival` columns must be comparable.

    Results hold the joined records as the structs `child` and `parent`.
    """

    children: DataFrame
    parents: DataFrame
    child_key: str
    parent_key: str

    def result(self) -> DataFrame:
        """Join the latest version of each child to the latest version of its parent.

        Both sides are deduplicated first: joining first would return an outdated version of a child
        whose latest version references an unknown parent.
        """
        return self._hot_parents.join(
            get_latest_records(self.children, self.child_key).select(
                self.parent_key, struct("*").alias("child")
            ),
            get_latest_records(self.parents, self.parent_key).select(
                self.parent_key, struct("*").alias("parent")
            ),
        )

    def changelog(self) -> DataFrame:
        """Return every change event: the triggering record's `arrival`, `op`, the child key and both records.

        A child version is emitted with every parent version whose validity interval overlaps its own.
        For nearly all parents, an equi-join can check every pair of versions. The few with too many
        pairs use a range join, which needs more shuffles but produces almost no non-matching pairs.
        """
        key = self.parent_key
        skewed_keys = self._crowded_parents()
        spans = self._child_spans.drop("next_parent")
        # Upserts and deletes both read the spans. For small inputs, recomputing is cheaper than materializing.
        if skewed_keys or not is_small(self.children):
            spans = stage(spans, compact=True)
        if skewed_keys is None:
            overlaps = self._direct_overlaps(spans, self.parents)
        else:
            versions = stage(
                self._parent_spans(skewed_keys.matching(self.parents, key)).drop(
                    "parent_until"
                )
            )
            skewed_spans = skewed_keys.matching(spans.drop("old_parent"), key)
            range_joined = range_join(
                skewed_spans,
                versions,
                key,
                "parent_arrival",
                low="arrival",
                high="until",
                with_previous=True,
            )
            equi_joined = self._direct_overlaps(
                skewed_keys.others(spans, key), skewed_keys.others(self.parents, key)
            )
            overlaps = equi_joined.unionByName(range_joined, allowMissingColumns=True)

        upserts = overlaps.selectExpr(
            "greatest(arrival, parent_arrival) AS arrival",
            "'upsert' AS op",
            self.child_key,
            "child",
            "parent",
        )
        deletes = self._moves(spans).filter("was_joined AND NOT is_joined")
        deletes = deletes.selectExpr("arrival", "'delete' AS op", self.child_key)
        return upserts.unionByName(deletes, allowMissingColumns=True)

    def child_steps(self) -> DataFrame:
        """Return one row per child record, with its key and:

        - `arrival`, and `until`, the arrival of the child's next record;
        - `is_stale`, the parent key after the record is applied, and `old_parent`, the parent key before;
        - `known_since`, the parent's first arrival, and `is_joined`, whether the child is joined after this record.
        """
        steps = self._child_spans.withColumn(
            "is_stale", expr("child.arrival != arrival")
        )
        return self._with_known_since(steps.drop("child", "next_parent"), "is_joined")

    def moves(self) -> DataFrame:
        """Return the records that changed a child's parent key, with `was_joined` and `is_joined` flags."""
        return self._moves(self._child_spans)

    def fan_out(self) -> DataFrame:
        """Return one row per parent record, with the number of children it emits as `fan_out`.

        Uses a running count of each parent's children, so the change events are never materialized.
        """
        key = self.parent_key
        deltas = self._child_spans.filter(f"NOT old_parent <=> {key}").selectExpr(
            "arrival", f"stack(2, {key}, 1, old_parent, -1) AS ({key}, shift)"
        )
        updates = self.parents.selectExpr("arrival", key, "0 AS shift")
        timeline = Timeline(
            self.children.select(key, "arrival").unionByName(updates.drop("shift")),
            key,
            "arrival",
        )
        events = deltas.filter(f"{key} IS NOT NULL").unionByName(updates)
        return (
            timeline.scan(events, distinct=True, fan_out=sum_before(col("shift")))
            .filter("shift = 0")
            .drop("shift")
        )

    def last_emissions(self) -> DataFrame:
        """Return the last upsert per parent. Upserts from the same parent record are ordered by child key.

        Only the final child version before a parent change or the end of the log matters, paired with
        the parent version in effect when it ended. The cost is therefore linear regardless of fan-out.
        """
        key = self.parent_key
        span_ends = self._child_spans.filter(f"NOT next_parent <=> {key}").selectExpr(
            key,
            "until IS NULL AS endless",
            "coalesce(until, arrival) AS at",
            "arrival",
            self.child_key,
            "child",
        )
        updates = self.parents.selectExpr(
            key,
            "false AS endless",
            "arrival AS at",
            f"struct({VERSION_SQL} AS version, struct(*) AS record) AS offer",
        )
        # Choosing split points only needs a rough guess at which child versions are open-ended.
        estimated_ends = self.children.selectExpr(
            key, "hash(arrival) > 0 AS endless", "arrival AS at"
        )
        scanned = Timeline(
            estimated_ends.union(updates.drop("offer")), key, ["endless", "at"]
        ).scan(
            span_ends.unionByName(updates, allowMissingColumns=True),
            distinct=True,
            standing=max_before(col("offer")),
            last_update=max_before(col("offer.version.arrival")),
        )
        upserts = scanned.filter(
            "child IS NOT NULL AND standing IS NOT NULL"
        ).selectExpr(
            key,
            "greatest(arrival, last_update) AS arrival",
            self.child_key,
            "child",
            "standing.record AS parent",
        )
        return latest(upserts, key, struct("arrival", self.child_key))

    def _crowded_parents(self) -> KeyFilter | None:
        """Return a filter for parents exceeding both the version and pair limits of a direct join, or None."""
        key = self.parent_key
        spark = self.parents.sparkSession
        max_versions = settings.DIRECT_JOIN_MAX_VERSIONS.get(spark)
        max_pairs = settings.DIRECT_JOIN_MAX_PAIRS.get(spark)
        if row_bound(self.parents) <= max_versions:
            return None
        occurrences = self.parents.selectExpr(key, "true AS own").union(
            self.children.selectExpr(key, "false")
        )
        counts = occurrences.groupBy(key).agg(
            count_if("own").alias("versions"), count("*").alias("mentions")
        )
        skewed_keys = counts.filter(
            f"versions > {max_versions} AND mentions - versions + 1 > {max_pairs} / versions"
        ).select(key)
        return KeyFilter(stage(skewed_keys), key) if skewed_keys.count() else None

    def _direct_overlaps(self, spans: DataFrame, parents: DataFrame) -> DataFrame:
        return self._hot_parents.join(spans, self._parent_spans(parents)).filter(
            "(until IS NULL OR parent_arrival < until) AND (parent_until IS NULL OR arrival < parent_until)"
        )

    def _moves(self, spans: DataFrame) -> DataFrame:
        key = self.parent_key
        key_changes = spans.filter(f"old_parent != {key}").selectExpr(
            self.child_key, "arrival", f"{key} AS new_parent", f"old_parent AS {key}"
        )
        key_changes = self._with_known_since(key_changes, "was_joined").selectExpr(
            self.child_key,
            "arrival",
            "was_joined",
            f"{key} AS old_parent",
            f"new_parent AS {key}",
        )
        return self._with_known_since(key_changes, "is_joined").drop("known_since")

    def _with_known_since(self, df: DataFrame, joined_flag_col: str) -> DataFrame:
        key = self.parent_key
        first_arrivals = self.parents.groupBy(key_hash([key]), key).agg(
            F.min("arrival").alias("known_since")
        )
        df = self._hot_parents.join(
            df, first_arrivals.select(key, "known_since"), "left"
        )
        return df.withColumn(
            joined_flag_col, expr("coalesce(known_since < arrival, false)")
        )

    def _parent_spans(self, parents: DataFrame) -> DataFrame:
        return table_changelog(parents, self.parent_key).selectExpr(
            self.parent_key,
            "arrival AS parent_arrival",
            "next.arrival AS parent_until",
            "after AS parent",
        )

    @cached_property
    def _child_spans(self) -> DataFrame:
        key = self.parent_key
        return table_changelog(self.children, self.child_key, ahead=[key]).selectExpr(
            self.child_key,
            f"after.{key}",
            f"before.{key} AS old_parent",
            f"next.{key} AS next_parent",
            "arrival",
            "next.arrival AS until",
            "after AS child",
        )

    @cached_property
    def _hot_parents(self) -> HotKeys:
        return HotKeys(self.children, self.parent_key)
