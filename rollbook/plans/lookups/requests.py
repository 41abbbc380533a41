"""Key and range lookup jobs."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from rollbook.functions.json_text import to_json_object
from rollbook.model import ENROLLMENT, INPUT_ENTITIES, STUDENT, Entity
from rollbook.operators.joins import as_of_join
from rollbook.operators.lookups import lookup_keys, lookup_ranges, build_range_predicate
from rollbook.operators.skew import KeyFilter
from rollbook.operators.tables import VERSION_SQL, get_latest_records
from rollbook.sinks.store import Snapshot, Store, Transaction
from rollbook.sources.tables import (
    read_change_feed,
    read_changes,
    read_requests,
    read_table,
    split_feed,
)
from rollbook.streaming.replay import CHANGE_ORDER, DEFAULT_BATCHES, Replay
from rollbook.views import entity_table
from rollbook.workspace import row_bound, stage

ANSWERS_TABLE = "answers"
_ENTITIES_BY_STORE_NAME = {"students": STUDENT, "enrollments": ENROLLMENT}


def student_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest student record for each key lookup request. Keys must match exactly."""
    requests = read_requests(spark, data_dir, "get", "students").select(
        "request_id", "first_key"
    )
    matching_changes = KeyFilter(requests, "first_key").matching(
        read_changes(spark, data_dir, STUDENT), STUDENT.key
    )
    answers = lookup_keys(
        requests, get_latest_records(matching_changes, STUDENT.key), STUDENT.key
    )
    return answers.select("request_id", "is_found", *STUDENT.fields)


def student_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest student records in each requested id range (inclusive), numbered in id order."""
    requests = read_requests(spark, data_dir, "range", "students").select(
        "request_id", "first_key", "last_key"
    )
    matching_changes = read_changes(spark, data_dir, STUDENT).filter(
        build_range_predicate(requests, STUDENT.key)
    )
    students = stage(
        get_latest_records(matching_changes, STUDENT.key).select(*STUDENT.fields)
    )
    return lookup_ranges(requests, students, STUDENT.key).select(
        "request_id", "row_no", *STUDENT.fields
    )


def enrollment_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested enrollment as of the request time, to audit what users were shown."""
    requests = read_requests(spark, data_dir, "get", "enrollments").selectExpr(
        "request_id", "first_key AS enrollment_id", "requested_at AS at"
    )
    changes = read_changes(spark, data_dir, ENROLLMENT)
    versions = KeyFilter(requests, ENROLLMENT.key).matching(changes, ENROLLMENT.key)
    versions = versions.selectExpr(
        ENROLLMENT.key,
        "arrival.arrived_at AS at",
        f"{VERSION_SQL} AS version",
        "struct(*) AS record",
    )
    return as_of_join(
        requests, versions, ENROLLMENT.key, "at", "version", "request_id"
    ).selectExpr(
        "request_id",
        "match IS NOT NULL AS is_found",
        "match.record.arrival.seq",
        *(f"match.record.{name}" for name in ENROLLMENT.fields),
    )


def live_view_queries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Serve key and range lookups from the student and enrollment views while a stream updates them.

    Each request is served from the first commit that contains every change that arrived before the request
    time. The reader pins that snapshot, so all rows of an answer are consistent even while the stream writes
    the next commit. Each answer records the commit as `view_version` and its latest arrival time as
    `view_as_of`. A request with no matches returns one row with `is_found` set to false.
    """
    view_store = Store(spark, out_dir)
    answer_store = Store(spark, view_store.path(ANSWERS_TABLE))
    requests = read_table(spark, data_dir, "store_requests")
    requests = requests.filter(
        col("verb").isin("get", "range")
        & col("store_name").isin(*_ENTITIES_BY_STORE_NAME)
    )

    @inheritable_thread_target(spark)
    def answer_from_snapshot(snapshot: Snapshot) -> None:
        if snapshot.progress["as_of"] is not None:
            _answer_pending_requests(
                requests, snapshot, answer_store, through=snapshot.progress["as_of"]
            )

    with ThreadPoolExecutor(1) as reader_pool:
        futures = []
        replay = Replay(
            read_change_feed(spark, data_dir), view_store, batches, CHANGE_ORDER
        )
        replay.run(
            _upsert_entities,
            on_commit=lambda snapshot: futures.append(
                reader_pool.submit(answer_from_snapshot, snapshot)
            ),
        )
        for future in futures:
            future.result()
    _answer_pending_requests(
        requests, view_store.snapshot(), answer_store, through=2**63 - 1
    )
    return answer_store.read(ANSWERS_TABLE)


def _upsert_entities(changes: DataFrame, transaction: Transaction) -> None:
    for entity, log in zip(INPUT_ENTITIES, split_feed(changes), strict=True):
        transaction.write(entity_table(entity), get_latest_records(log, entity.key))
    high_watermark = greatest(
        F.max(unix_micros("arrival.arrived_at")), lit(transaction.progress.get("as_of"))
    )
    transaction.progress["as_of"] = changes.select(high_watermark).first()[0]


def _answer_pending_requests(
    requests: DataFrame, snapshot: Snapshot, answer_store: Store, through: int
) -> None:
    """Write answers for pending requests made at or before `through` (epoch microseconds)."""
    pending_requests = requests.filter(unix_micros("requested_at") <= through)
    if answer_store.snapshot().has(ANSWERS_TABLE):
        pending_requests = stage(
            pending_requests.join(
                answer_store.read(ANSWERS_TABLE).filter("row_no = 1"),
                "request_id",
                "left_anti",
            )
        )
        if not row_bound(pending_requests):
            return
    with answer_store.transaction() as transaction:
        entity_answers = [
            _build_answers(
                pending_requests.filter(col("store_name") == name), snapshot, entity
            )
            for name, entity in _ENTITIES_BY_STORE_NAME.items()
        ]
        snapshot_columns = {
            "view_version": lit(snapshot.number),
            "view_as_of": timestamp_micros(
                lit(snapshot.progress["as_of"]).cast("long")
            ),
        }
        transaction.write(
            ANSWERS_TABLE,
            reduce(DataFrame.unionByName, entity_answers).withColumns(snapshot_columns),
        )


def _build_answers(
    requests: DataFrame, snapshot: Snapshot, entity: Entity
) -> DataFrame:
    key_requests = requests.filter("verb = 'get'")
    range_requests = requests.filter("verb = 'range'")
    answers = lookup_keys(
        key_requests,
        snapshot.read(entity.view, KeyFilter(key_requests, "first_key")),
        entity.key,
    )
    answers = answers.withColumn("row_no", lit(1).cast("long"))
    if not range_requests.isEmpty():
        candidate_records = stage(
            snapshot.read(entity.view).filter(
                build_range_predicate(range_requests, entity.key)
            )
        )
        hits = lookup_ranges(range_requests, candidate_records, entity.key).withColumn(
            "is_found", lit(True)
        )
        misses = range_requests.join(
            hits.filter("row_no = 1").select("request_id"), "request_id", "left_anti"
        )
        misses = misses.withColumns({"is_found": lit(False), "row_no": lit(1)})
        answers = answers.unionByName(hits).unionByName(
            misses, allowMissingColumns=True
        )
    return answers.select(
        *requests.columns,
        "row_no",
        "is_found",
        col(entity.key).alias("record_id"),
        "arrival.seq",
        when(col("is_found"), to_json_object(*entity.fields)).alias("record_json"),
    )
