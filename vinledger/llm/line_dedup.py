"""Remove exact and near-duplicate lines across a corpus using only DataFrame operations.

1. Compute a MinHash signature of each distinct line's character shingles and split it into bands.
2. Bucket lines by band, then compare each line exactly with the bucket's leader (its most frequent
   line). This resolves a large cluster of variants with one comparison per line.
3. In buckets that still span several components, compare the lines outside the largest component
   with the other lines, in blocks. This ensures no connection within a bucket is missed.
4. Compute connected components with union-find and keep the first line of each.

The number of comparisons is quadratic only when many dissimilar lines share a bucket. Even then,
the work is distributed across blocks and only matching pairs are emitted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinledger.llm.columns import WORD, let
from vinledger.llm.line_signatures import LineMatchingConfig
from vinledger.llm.union_find import find_roots
from vinledger.llm.workspace import settings, workspace
from vinledger.operators.rows import union_all
from vinledger.runtime import Materialize, materialize

# Lines are keyed by a 128-bit hash to avoid collisions even across trillions of distinct lines.
_LINE_KEY = ["key_high", "key_low"]
_POSITION_COLUMNS = ["doc_id", "text_key", "line_no"]
_BLOCK_LINES = 256
_LONG_LINE_BYTES = 4096
# Hot buckets are estimated from a sample. This affects partitioning only, never the results.
_SAMPLED_SHARE, _FULLEST_BUCKETS = 0.01, 10_000
# Intermediate tables hold hashes, ids and distinct lines, so dictionary encoding is wasted work.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


def dedup_lines(
    docs: DataFrame, config: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, and dropped line numbers (`removed_lines`).

    Lines are split on line feeds, numbered from 0, and trimmed before comparison. Each duplicate
    group keeps the line with the lowest `doc_id` (nulls first) and line number. Blank lines are
    always kept, and null text stays null. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash.
    """
    return _with_lines_removed(docs, config).select(
        "doc.doc_id", "doc.text", "removed_lines"
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines` and drop documents that lose all their words."""
    deduped = _with_lines_removed(docs, config)
    return deduped.filter(~F.col("emptied")).select("doc.*")


def _with_lines_removed(docs: DataFrame, config: LineMatchingConfig) -> DataFrame:
    with workspace(docs.sparkSession) as checkpoint, settings(
        docs.sparkSession, _NO_DICTIONARY_OPTIONS
    ):
        removals = materialize(
            _find_lines_to_remove(_explode_lines(docs), config, checkpoint)
        )
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), F.xxhash64("text").alias("own_key")
    )
    join_condition = F.equal_null("doc.doc_id", "doc_id") & (
        F.col("own_key") == F.col("text_key")
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "line_nos")
        return F.array_join(F.transform(line_nos, lambda line_no: lines[line_no]), "\n")

    has_removals = F.col("line_nos").isNotNull()
    text = F.when(
        has_removals, let(F.split("doc.text", "\n"), join_remaining_lines)
    ).otherwise(F.col("doc.text"))
    return keyed_docs.join(removals, join_condition, "left").select(
        F.col("doc").withField("text", text).alias("doc"),
        F.coalesce("line_nos", F.array()).alias("removed_lines"),
        (has_removals & ~text.rlike(WORD)).alias("emptied"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and hash key."""
    exploded = docs.select(
        "doc_id", "text", F.xxhash64("text").alias("text_key")
    ).select(
        "doc_id",
        "text_key",
        F.posexplode(F.split("text", "\n")).alias("line_no", "raw"),
    )
    raw, whitespace = F.col("raw"), " \t\v\f\r"
    # Trimming scans the whole line, so skip it for the many lines that don't need it.
    needs_trim = F.greatest(
        *(raw.startswith(char) | raw.endswith(char) for char in whitespace)
    )
    line = F.when(needs_trim, F.btrim(raw, F.lit(whitespace))).otherwise(raw)
    lines = exploded.select(*_POSITION_COLUMNS, line.alias("line")).filter(
        F.col("line") != ""
    )
    return lines.withColumns(
        {name: F.xxhash64(F.lit(name), "line") for name in _LINE_KEY}
    )


def _find_lines_to_remove(
    lines: DataFrame, config: LineMatchingConfig, checkpoint: Materialize
) -> DataFrame:
    """Return the `line_nos` to remove from each document."""
    signatures = checkpoint(_compute_signatures(lines, config))
    members = checkpoint(_bucket_members(signatures, checkpoint))
    flagged = signatures.join(
        _member_and_leader_ids(members).withColumn("involved", F.lit(True)),
        "id",
        "left",
    )
    candidates = flagged.filter((F.col("copies") > 1) | F.col("involved"))
    line_to_compare = F.when(F.col("involved"), F.col("line")).alias("line")
    occurrences = checkpoint(
        lines.join(candidates, _LINE_KEY).select(
            "id", *_POSITION_COLUMNS, line_to_compare
        )
    )
    first_seen = checkpoint(_first(occurrences, "id", *_POSITION_COLUMNS, "line"))
    texts = first_seen.select("id", "line").filter(F.isnotnull("line"))

    candidate_members = _prune_members_by_bitmap(members, texts, config, checkpoint)
    comparisons = checkpoint(_compare_with_leaders(candidate_members, texts, config))
    roots = find_roots(comparisons.filter("linked").select("id", "leader"), checkpoint)
    followers = _relabel_components(
        comparisons.withColumn("component", F.col("id")), roots
    )
    merged_roots = find_roots(
        checkpoint(_find_follower_edges(followers, config, checkpoint)), checkpoint
    )

    components = _relabel_components(
        _relabel_components(first_seen.withColumn("component", F.col("id")), roots),
        merged_roots,
    )
    duplicates = occurrences.join(
        _first(components, "component", *_POSITION_COLUMNS).select(
            F.struct(*_POSITION_COLUMNS).alias("kept")
        ),
        [F.equal_null(name, f"kept.{name}") for name in _POSITION_COLUMNS],
        "left_anti",
    )
    line_nos = F.sort_array(F.collect_set("line_no")).alias("line_nos")
    return duplicates.groupBy("doc_id", "text_key").agg(line_nos)


def _first(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg(F.min(F.struct(*columns)).alias("row"))
        .select(key, "row.*")
    )


def _relabel_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, F.col("component") == F.col("node"), "left")
    return joined.withColumn("component", F.coalesce("root", "component")).drop(
        "node", "root"
    )


def _compute_signatures(lines: DataFrame, config: LineMatchingConfig) -> DataFrame:
    """Compute a signature and `id` for each distinct line.

    Frequent lines get lower ids, so an original becomes the leader and root of its variants.
    """
    frequency_offset = F.shiftleft(F.floor(F.log2("copies")), 57)
    distinct_lines = lines.groupBy(*_LINE_KEY).agg(
        F.count("*").alias("copies"), F.first("line").alias("line")
    )
    signatures = config.signatures(distinct_lines, [*_LINE_KEY, "copies"])
    return signatures.withColumn(
        "id", F.monotonically_increasing_id() - frequency_offset
    )


def _bucket_members(signatures: DataFrame, checkpoint: Materialize) -> DataFrame:
    """Return one row per bucket `leader` and follower `id`.

    `bands` is a bitmask of the bands in which the line has that leader. `company` is true if any
    of those buckets contains another follower.
    """
    collisions = checkpoint(_find_bucket_collisions(signatures, checkpoint))
    buckets = collisions.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    members = collisions.join(checkpoint(buckets.filter(F.col("size") > 1)), "bucket")
    return (
        members.filter(F.col("id") != F.col("leader"))
        .groupBy("leader", "id")
        .agg(
            F.expr("bit_or(shiftleft(1L, band)) AS bands"),
            (F.max("size") > 2).alias("company"),
        )
    )


def _find_bucket_collisions(
    signatures: DataFrame, checkpoint: Materialize
) -> DataFrame:
    """Return the `id`, `bucket` and `band` of every line that shares a bucket with another.

    Nearly all buckets are singletons, which are filtered out with a single sort. Hot buckets
    bypass the sort to avoid skew, since each would be processed by one task.
    """
    entry_columns = "id", F.posexplode("buckets").alias("band", "bucket")
    sample_counts = (
        signatures.sample(_SAMPLED_SHARE, seed=0)
        .select(*entry_columns)
        .groupBy("bucket")
        .count()
    )
    hot_buckets = (
        sample_counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"))
        .limit(_FULLEST_BUCKETS)
    )
    entries = signatures.select(*entry_columns)
    hot_buckets = F.broadcast(checkpoint(hot_buckets.select("bucket")))
    has_collision = F.count("*").over(Window.partitionBy("bucket")) > 1
    regular_entries = entries.join(hot_buckets, "bucket", "left_anti").withColumn(
        "shared", has_collision
    )
    hot_entries = entries.join(hot_buckets, "bucket", "left_semi")
    return hot_entries.unionByName(regular_entries.filter("shared").drop("shared"))


def _prune_members_by_bitmap(
    members: DataFrame,
    texts: DataFrame,
    config: LineMatchingConfig,
    checkpoint: Materialize,
) -> DataFrame:
    """Drop members whose `bitmap` rules out a match with every other line in their buckets.

    This avoids exact comparisons between lines that only share a substring.
    """
    bitmaps = checkpoint(config.bitmaps(texts))
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.count("*") / _BLOCK_LINES).alias("blocks")
    )
    leaders = checkpoint(
        block_counts.join(bitmaps.toDF("leader", "leader_bitmap"), "leader")
    )
    may_match_leader = config.may_link(F.col("bitmap"), F.col("leader_bitmap"))
    with_bitmaps = members.join(leaders, "leader").join(bitmaps, "id")
    with_bitmaps = with_bitmaps.withColumns(
        {
            "like_leader": may_match_leader,
            "bitmap": F.when(F.col("company"), F.col("bitmap")),
        }
    )
    with_bitmaps = checkpoint(with_bitmaps.drop("leader_bitmap"))
    with_peers = with_bitmaps.filter("company")
    unmatched = with_peers.filter(~F.col("like_leader"))
    peer_candidates = _join_blocks(
        unmatched, with_peers, config, F.col("a.id") != F.col("b.id"), how="semi"
    )
    candidates = union_all(
        [with_bitmaps.filter("like_leader"), peer_candidates.drop("block").distinct()]
    )
    return candidates.select("leader", "blocks", "id", "bands", "bitmap")


def _member_and_leader_ids(members: DataFrame) -> DataFrame:
    return members.select(F.explode(F.array("id", "leader")).alias("id")).distinct()


def _join_blocks(
    small_side: DataFrame,
    large_side: DataFrame,
    config: LineMatchingConfig,
    pair_filter: Column,
    *exact_conditions: Column,
    how: str,
) -> DataFrame:
    """Join `small_side` (alias `a`) to `large_side` (alias `b`) on candidate matches in a bucket.

    Pairs must also satisfy `pair_filter` and `exact_conditions`. This is a salted join: each
    leader's followers are hashed into blocks, and the small side is replicated to every block.
    """
    left = small_side.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    right = large_side.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    conditions_by_cost = [
        *(F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("leader", "block")),
        pair_filter,
        F.col("a.bands").bitwiseAND(F.col("b.bands")) != 0,
        config.may_link(F.col("a.bitmap"), F.col("b.bitmap")),
        *exact_conditions,
    ]
    return left.alias("a").join(right.alias("b"), conditions_by_cost, how)


def _compare_with_leaders(
    members: DataFrame, texts: DataFrame, config: LineMatchingConfig
) -> DataFrame:
    """Return whether each member matches its leader (`linked`) and the `size` of its shingle set.

    Members that share a bucket with other followers also get `changes`, the symmetric difference
    between their shingles and the leader's.
    """
    member_columns = ["id", "bands", "bitmap"]
    pairs = members.join(texts.toDF("leader", "leader_line"), "leader").join(
        texts, "id"
    )
    # Shingle each leader once per block of followers. Long lines are spread over more blocks.
    num_blocks = F.col("blocks") * F.ceil(F.octet_length("line") / _LONG_LINE_BYTES)
    by_block = pairs.groupBy(
        "leader", "leader_line", F.pmod(F.xxhash64("id"), num_blocks)
    )
    leader_blocks = by_block.agg(
        F.collect_list(F.struct(*member_columns, "line")).alias("followers")
    ).withColumn("leading", F.array_distinct(config.shingles(F.col("leader_line"))))
    shingled = leader_blocks.select(
        "leader", "leading", F.inline("followers")
    ).withColumn("own", config.shingles(F.col("line")))
    # Keep set operations outside lambdas so that they use codegen.
    diffs = shingled.withColumns(
        {
            "added": F.array_except("own", "leading"),
            "lost": F.array_except("leading", "own"),
        }
    )
    num_added, num_removed, leader_size = map(F.size, ("added", "lost", "leading"))
    size = leader_size + num_added - num_removed
    return diffs.select(
        "leader",
        *member_columns,
        size.alias("size"),
        config.is_link(size + leader_size, num_added + num_removed).alias("linked"),
        F.when(F.isnotnull("bitmap"), F.concat("added", "lost")).alias("changes"),
    )


def _find_follower_edges(
    followers: DataFrame, config: LineMatchingConfig, checkpoint: Materialize
) -> DataFrame:
    """Return edges between components that have matching followers in the same bucket.

    The result may include self-loops. The symmetric difference of two sets equals that of their
    symmetric differences with a third set. Followers are therefore compared using their diffs
    against the leader, which are much smaller than the full shingle sets.
    """
    followers = followers.filter(F.isnotnull("bitmap"))
    component_sizes = followers.groupBy("leader", "component").count()
    leader_stats = component_sizes.groupBy("leader").agg(
        F.count("*").alias("parts"),
        F.max_by("component", "count").alias("largest"),
        F.ceil(F.sum("count") / _BLOCK_LINES).alias("blocks"),
    )
    unresolved = followers.join(
        checkpoint(leader_stats.filter(F.col("parts") > 1)), "leader"
    )
    candidates = checkpoint(
        unresolved.withColumn("stray", F.col("component") != F.col("largest"))
    )
    is_cross_component = ~F.col("b.stray") | (
        F.col("a.component") < F.col("b.component")
    )
    intersection_size = F.size(F.array_intersect("a.changes", "b.changes"))
    diff_size = F.size("a.changes") + F.size("b.changes") - 2 * intersection_size
    is_match = config.is_link(F.col("a.size") + F.col("b.size"), diff_size)
    # Use a left join: AQE would split both sides of an inner join into quadratically many tiny tasks.
    edges = _join_blocks(
        candidates.filter("stray"),
        candidates,
        config,
        is_cross_component,
        is_match,
        how="left",
    )
    endpoints = "a.component", F.coalesce("b.component", "a.component")
    return edges.select(*endpoints).toDF("one", "other").distinct()
