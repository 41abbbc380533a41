"""Remove boilerplate lines whose template, such as "Posted by * on * in the news", recurs across documents.

Templates are mined with a fixed-depth tree (see `line_templates`), whose leaves are the shuffle key. Lines are
pre-aggregated and shuffled as compact fingerprints. A leaf with too many distinct lines for one task is split
by their rarest tokens, which bounds group size while keeping the lines of a template co-located.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from rollbook.llm.corpus import deduplicate_by_doc_id, join_on_doc_id
from rollbook.llm.line_templates import WILDCARD, ParsedLines, generalise
from rollbook.llm.tasks import (
    binary_array,
    iter_chunk_slices,
    flat_bytes,
    map_batches,
    map_chunks,
    run_bounds,
)
from rollbook.operators.skew import KeyFilter, salted_join
from rollbook.workspace import row_bound, stage


@dataclass(frozen=True)
class _TemplateThresholds:
    """Minimum similarity for lines to share a template, and minimum occurrences for a boilerplate candidate."""

    similarity: float
    min_constants: int
    min_uses: int


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = False,
    leading_tokens: int = 2,
    similarity: float = 0.5,
    min_constants: int = 4,
    leaf_lines: int = 4096,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Remove boilerplate lines, returning `doc_id`, `text`, `n_lines`, `n_removed`, `removed` and the `carry` columns.

    A line is removed if its template occurs in at least `min_documents` distinct texts; exact duplicate texts count
    once, as copying an article does not make it boilerplate. With `keep_first`, the lowest `doc_id` for a template
    keeps its lines. Lines share a template if they have the same token count and `leading_tokens`, and their matching
    tokens reach both the `similarity` fraction and the `min_constants` count. `removed` lists each zero-based `line_no`
    with the hash of its `template`, choosing the one with the highest document frequency if there are several.

    A null text stays null and has no lines. Blank lines are always kept, long texts and lines are not truncated, and a
    text with every line removed becomes empty. For null and duplicate ids see `deduplicate_by_doc_id`. Extra columns
    not listed in `carry` are dropped, and empty input produces empty output.
    """
    docs = deduplicate_by_doc_id(docs, *carry)
    locations = stage(_locate_lines(docs, leading_tokens))
    thresholds = _TemplateThresholds(similarity, min_constants, min_uses=min_documents)
    templates = _find_templates(
        _distinct_lines(docs, leading_tokens), locations, thresholds, leaf_lines
    )

    matches = stage(
        salted_join(locations.drop("leaf"), templates, "line", like=locations).drop(
            "line"
        )
    )
    freq = matches.groupBy("template").agg(
        count_distinct("text_hash").alias("texts"), F.min("doc_id").alias("first")
    )
    to_drop = salted_join(
        matches, freq.filter(col("texts") >= min_documents), "template"
    )
    if keep_first:
        to_drop = to_drop.filter("doc_id != first")
    to_drop = to_drop.repartition("doc_id").groupBy("doc_id", "line_no")
    to_drop = to_drop.agg(
        F.max(struct("texts", "template"))["template"].alias("template")
    )
    removals = to_drop.groupBy("doc_id").agg(
        array_sort(collect_list(struct("line_no", "template"))).alias("gone")
    )

    docs = join_on_doc_id(
        docs.select("doc_id", "text", struct(*carry).alias("carried")), removals, "left"
    )
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), gone.line_no), n -> lines[n])"
    # Bind the lines in a lambda so the text is split once, even if Spark copies this expression into a later filter.
    cleaned_text_sql = f"transform(array(split(text, '\\n')), lines -> array_join({kept_lines_sql}, '\\n'))[0]"
    return docs.selectExpr(
        "doc_id",
        f"IF(gone IS NULL, text, {cleaned_text_sql}) AS text",
        "CAST(coalesce(array_size(split(text, '\\n')), 0) AS BIGINT) AS n_lines",
        "CAST(coalesce(array_size(gone), 0) AS BIGINT) AS n_removed",
        "coalesce(gone, array()) AS removed",
        "carried.*",
    )


def _locate_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    def extract_locations(chunk: pa.RecordBatch) -> pa.RecordBatch:
        lines = ParsedLines(chunk["text"], leading_tokens)
        doc_columns = {
            name: chunk[name].take(lines.texts) for name in ("doc_id", "text_hash")
        }
        line_columns = {
            "line_no": lines.numbers.astype(np.int32),
            "leaf": lines.leaves,
            "line": lines.hashes,
        }
        return pa.record_batch(doc_columns | line_columns)

    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    return map_chunks(
        texts,
        extract_locations,
        "doc_id long, text_hash long, line_no int, leaf long, line long",
    )


def _aggregate_line_counts(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Sum `uses` by `group` and `line`, and sort by those keys."""
    groups = lines["group"].to_numpy()
    hashes = lines["line"].to_numpy()
    sort_idx = np.lexsort([hashes, groups])
    starts = run_bounds(groups[sort_idx], hashes[sort_idx])[:-1]
    counts = pa.array(np.add.reduceat(lines["uses"].to_numpy()[sort_idx], starts))
    return lines.take(sort_idx[starts]).set_column(
        lines.schema.get_field_index("uses"), lines.field("uses"), counts
    )


def _distinct_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Deduplicate and count lines within each batch of texts, using the leaf as the `group` key."""

    def parse_chunk(texts: pa.Array) -> pa.RecordBatch:
        lines = ParsedLines(texts, leading_tokens)
        columns = (
            lines.leaves,
            lines.hashes,
            np.ones_like(lines.hashes),
            lines.fingerprints(),
        )
        return pa.record_batch(list(columns), ["group", "line", "uses", "tokens"])

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            yield _aggregate_line_counts(
                pa.concat_batches(
                    [parse_chunk(texts[s]) for s in iter_chunk_slices(texts)]
                )
            )

    return map_batches(
        docs.select("text"),
        parse_partition,
        "group long, line long, uses long, tokens binary",
    )


def _find_templates(
    lines: DataFrame,
    locations: DataFrame,
    thresholds: _TemplateThresholds,
    leaf_lines: int,
) -> DataFrame:
    """Map each `line` to every `template` it belongs to that is frequent enough to be a boilerplate candidate."""
    leaf_sizes = locations.groupBy("leaf").agg(count_distinct("line").alias("lines"))
    hot_leaves = stage(leaf_sizes.filter(col("lines") > leaf_lines))
    hot_results = []
    if row_bound(hot_leaves):
        lines = stage(lines)
        hot_filter = KeyFilter(hot_leaves, "leaf")
        hot_df = (
            hot_filter.matching(lines, "group")
            .groupBy("group", "line", "tokens")
            .agg(F.sum("uses").alias("uses"))
        )
        hot_results = [
            _resolve_final_templates(
                reduce(
                    DataFrame.union,
                    _mine_by_level(stage(hot_df), thresholds, leaf_lines),
                )
            )
        ]
        lines = hot_filter.others(lines, "group")
    return reduce(
        DataFrame.union,
        hot_results,
        _mine_templates(lines, thresholds).select("line", "template"),
    ).distinct()


def _mine_by_level(
    nodes: DataFrame, thresholds: _TemplateThresholds, leaf_lines: int
) -> Iterator[DataFrame]:
    """Yield (`line`, `template`) assignments for oversized leaves, mined in groups of at most about `leaf_lines` lines.

    An oversized node is first mined in hash shards to find its frequent templates. Each template replaces its member
    lines and may later merge into a more general one. Lines are then replicated to a child node for every token that
    could be a template's next rarest constant, meaning that enough more frequent tokens remain to reach the threshold.
    All lines of a template follow its constants in the same order, so even a rare template ends up in a node that fits
    in one task. A node whose lines already share enough constants has no children, and is mined again until it fits.
    """
    # Shards too small for any template to reach `min_uses` would never shrink their node.
    shard_size = max(leaf_lines, 2 * thresholds.min_uses)
    for depth in count():
        node_sizes = nodes.groupBy("group").count().filter("count > 1")
        nodes = salted_join(nodes, node_sizes, "group").withColumn(
            "shards", ceil(col("count") / shard_size)
        )
        shard_key = xxhash64("group", pmod(xxhash64("group", "line"), "shards"))
        nodes = stage(nodes.withColumns({"node": col("group"), "group": shard_key}))
        assignments = stage(
            _mine_templates(nodes.select("group", "line", "uses", "tokens"), thresholds)
        )
        yield assignments.select("line", "template")

        lines = _merge_shards(nodes.filter("shards > 1"), assignments)
        nodes = stage(
            _assign_child_nodes(
                lines if depth else _with_paths(stage(lines), thresholds),
                thresholds,
                depth,
            )
        )
        if not row_bound(nodes):
            return


def _merge_shards(shards: DataFrame, assignments: DataFrame) -> DataFrame:
    """Merge each node's shards back into one `group`, replacing lines with their assigned templates."""
    exprs = {
        "group": col("node"),
        "line": coalesce("template", "line"),
        "tokens": coalesce("pattern", "tokens"),
    }
    lines = shards.join(assignments, ["group", "line"], "left").withColumns(exprs)
    key_columns = list(exprs)
    if "path" in lines.columns:
        key_columns.append(expr(_constant_positions_sql("path")).alias("path"))
    lines = lines.select(*key_columns, "uses")
    return lines.groupBy(lines.columns[:-1]).agg(F.sum("uses").alias("uses"))


def _constant_positions_sql(positions_sql: str) -> str:
    """Build a SQL expression that filters byte positions in `tokens` to those that are not wildcards."""
    return (
        f"filter({positions_sql}, at -> substring(tokens, at, 2) != X'{WILDCARD:04x}')"
    )


def _with_paths(lines: DataFrame, thresholds: _TemplateThresholds) -> DataFrame:
    """Add `path`, the byte positions of candidate constant tokens, rarest first. Lines with none are dropped."""
    tokens = lines.withColumn(
        "at", explode(expr(_constant_positions_sql("sequence(1, length(tokens), 2)")))
    )
    tokens = stage(
        tokens.selectExpr(
            "line",
            "uses",
            "at",
            "xxhash64(`group`, at, substring(tokens, at, 2)) AS token",
        )
    )
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("lines"), F.sum("uses").alias("total")
    )
    frequent_tokens = salted_join(
        tokens,
        token_counts.filter(f"lines > 1 AND total >= {thresholds.min_uses}"),
        "token",
    )
    path = array_sort(collect_list(struct("lines", "token", "at")))["at"]
    return lines.join(frequent_tokens.groupBy("line").agg(path.alias("path")), "line")


def _assign_child_nodes(
    lines: DataFrame, thresholds: _TemplateThresholds, depth: int
) -> DataFrame:
    """Explode each line into its next-level nodes, keeping the remainder of its `path`."""
    min_matches = greatest(
        ceil(thresholds.similarity * (length("tokens") / 2)),
        lit(thresholds.min_constants),
    ).cast("int")
    max_step = size("path") - (min_matches - depth) + 1
    steps = when(min_matches <= depth, array(lit(0))).when(
        max_step > 0, sequence(lit(1), max_step)
    )
    child_key_sql = "IF(step = 0, `group`, xxhash64(`group`, path[step - 1], substring(tokens, path[step - 1], 2)))"
    return lines.withColumn("step", explode(steps)).selectExpr(
        f"{child_key_sql} AS group",
        "line",
        "uses",
        "tokens",
        "slice(path, step + 1, size(path)) AS path",
    )


def _resolve_final_templates(assignments: DataFrame) -> DataFrame:
    """Map each `line` to its final templates by transitively following merges into more general ones."""
    assignments = stage(assignments.distinct())
    parents = assignments.filter("line != template").selectExpr(
        "line AS template", "template AS wider"
    )
    while True:
        with_parents = stage(salted_join(assignments, parents, "template", "left"))
        if with_parents.filter("wider IS NOT NULL").isEmpty():
            return assignments
        assignments = stage(
            with_parents.selectExpr(
                "line", "coalesce(wider, template) AS template"
            ).distinct()
        )


def _mine_templates(lines: DataFrame, thresholds: _TemplateThresholds) -> DataFrame:
    """Assign each `line` a `template` within its `group`, keeping templates with at least `min_uses` occurrences.

    `pattern` holds the template's tokens.
    """
    similarity = thresholds.similarity
    min_constants = thresholds.min_constants
    min_uses = thresholds.min_uses

    def mine_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = batch["line"].to_numpy()
        counts = batch["uses"].to_numpy()
        data, offsets = flat_bytes(batch["tokens"])
        template_ids = hashes.copy()
        totals = counts.copy()
        patterns = data.copy()
        bounds = run_bounds(batch["group"].to_numpy())
        is_candidate = (np.diff(bounds) > 1) & (
            np.add.reduceat(counts, bounds[:-1]) >= min_uses
        )
        for start, end in zip(bounds[:-1][is_candidate], bounds[1:][is_candidate]):
            tokens = (
                data[offsets[start] : offsets[end]]
                .view(np.uint16)
                .reshape(end - start, -1)
            )
            templates, assignments = generalise(
                tokens, max(math.ceil(similarity * tokens.shape[1]), min_constants)
            )
            if len(templates) < len(tokens):
                is_merged = np.bincount(assignments)[assignments] > 1
                template_hashes = np.array(
                    list(map(xxh3_64_intdigest, templates)), np.uint64
                ).view(np.int64)
                template_ids[start:end][is_merged] = template_hashes[
                    assignments[is_merged]
                ]
                totals[start:end] = np.bincount(assignments, counts[start:end])[
                    assignments
                ]
                patterns[offsets[start] : offsets[end]] = (
                    templates[assignments].view(np.uint8).ravel()
                )
        template_columns = {
            "template": template_ids,
            "pattern": binary_array(patterns, offsets),
        }
        return pa.record_batch(
            {"group": batch["group"], "line": hashes} | template_columns
        ).filter(totals >= min_uses)

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = _aggregate_line_counts(pa.concat_batches([*pending, batch]))
            last_group_start = run_bounds(batch["group"].to_numpy())[-2]
            pending = [batch[last_group_start:]]
            yield mine_batch(batch[:last_group_start])
        yield from map(mine_batch, pending)

    grouped = lines.repartition("group").sortWithinPartitions("group")
    return map_batches(
        grouped, mine_partition, "group long, line long, template long, pattern binary"
    )
