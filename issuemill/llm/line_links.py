"""Edit-distance similarity self-join over lines, without materializing the matching pairs.

Implements Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011). Each line
is split into k + 1 segments, indexed by line length. Up to k edits leave at least one segment
intact and shift it by a bounded offset, so a line finds all its matches by probing a few of its own
substrings per length. Candidates are verified with banded bit-parallel edit distance.

Templates and near-duplicates cause skew, because many lines share a segment. Hot keys are handled
in three steps, all of which keep the result exact:

- The prefix filter of Chaudhuri et al. (2006) splits the key. An edit changes at most two of a
  line's character bigrams, so under any fixed ordering, matching lines share one of their first
  2k + 1. Ordering the bigrams of the key's template last means that lines become candidates only if
  they differ from the template in a similar way.
- Lines that are identical outside the same k positions form a *class*, as do all lines of up to k
  characters. Class members are known to match, so they are counted without being compared.
- The remaining candidates are compared in bounded-size tiles, each emitting one row per line.

Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_false, null_to_zero
from issuemill.llm.edit_distance import edit_distance, bind_once
from issuemill.llm.frames import salted_join, stored, sanitize_text
from issuemill.operators.groups import Groups, group_min, group_sum

# Candidate line IDs are hashed into this many slots to bound the size of the broadcast filter.
_HASH_FILTER_SLOTS = 1 << 20
# Number of lines sampled to approximate a hot key's template. The sample does not affect the links.
_TEMPLATE_SAMPLE_SIZE = 4
# When sizing tiles, a line takes one extra slot per this many characters.
_CHARS_PER_OPEN_POSITION = 4096
# Lines never contain a newline, so it can mask the positions where class members may differ.
_WILDCARD = "\n"
# Bytes per character in UTF-32.
_CHAR_BYTES = 4


def _enumerate_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield a (length difference, segment index, shift) probe for each possible segment match.

    At least one intact segment has no more edits than segments on either side of it, which bounds
    its shift from both ends.
    """
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            n_after = max_edits - segment
            min_shift = max(-segment, length_diff - n_after)
            max_shift = min(segment, length_diff + n_after)
            for shift in range(min_shift, max_shift + 1):
                yield length_diff, segment, shift


def _segment_key(
    max_edits: int, length_diff: Column, segment: Column, shift: Column
) -> Column:
    """Hash a segment into a join key.

    Slices the UTF-32 `wide` column, because each UTF-8 substring would need a scan from the start.
    """
    length = F.col("length").cast("long") - length_diff
    start, end = (F.floor(length * i / (max_edits + 1)) for i in (segment, segment + 1))
    start_byte = (start + shift) * _CHAR_BYTES + 1
    n_bytes = (end - start) * _CHAR_BYTES
    segment_bytes = F.substring("wide", start_byte.cast("int"), n_bytes.cast("int"))
    return F.xxhash64(length, segment, segment_bytes)


def _find_segment_hits(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return index entries and probes that match another line on `key`, with the key's `n_indexed`.

    A line's own segments act as both index entries and probes, so they are shuffled only once.
    """
    index_probes = [(0, segment, 0) for segment in range(max_edits + 1)]
    probes = index_probes + [
        probe for probe in _enumerate_probes(max_edits) if probe not in index_probes
    ]
    probe_cols = ["shorter", "segment", "shift"]
    probe_rows = F.inline(
        F.array(*[F.struct(*map(F.lit, (*p, p in index_probes))) for p in probes])
    )
    key = _segment_key(max_edits, *map(F.col, probe_cols)).alias("key")

    def build_postings(df: DataFrame) -> DataFrame:
        utf32_df = df.withColumn("wide", F.encode(sanitize_text("line"), "UTF-32"))
        probes_df = utf32_df.select(
            "line_id", "length", "wide", probe_rows.alias(*probe_cols, "is_indexed")
        )
        return probes_df.select(key, "line_id", "is_indexed")

    postings = build_postings(lines)
    key_aggs = {
        "n_indexed": group_sum(F.col("is_indexed").cast("int")),
        "least_id": group_min(F.col("line_id")),
        "minus_greatest_id": group_min(-F.col("line_id")),
    }
    window = Groups.of(
        lines, ["key"], ["line_id"], len(probes) * lines.count(), build_postings
    )
    hits = window.scan(postings, key_aggs).filter(
        "n_indexed > 0 and least_id < -minus_greatest_id"
    )
    return hits.select(*postings.columns, "n_indexed")


def _lines_with_hits(lines: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the lines that have at least one hit.

    Most lines have none, so prefilter with a bounded broadcast to keep their text out of the shuffle.
    """
    slot = F.pmod(F.hash("line_id"), _HASH_FILTER_SLOTS).alias("slot")
    hash_filter = F.broadcast(hits.select(slot).distinct())
    prefiltered = (
        lines.select("*", slot).join(hash_filter, "slot", "left_semi").drop("slot")
    )
    return prefiltered.join(hits.select("line_id").distinct(), "line_id", "left_semi")


def _hash_ngrams(line: Column, use_bigrams: Column) -> Column:
    """Return sorted hashes of a line's unigrams or bigrams, with a distinct hash per occurrence."""

    def hash_and_sort(chars: Column) -> Column:
        def hash_ngram(char: Column, i: Column) -> Column:
            return F.xxhash64(char, F.when(use_bigrams, F.get(chars, i + 1)))

        return F.sort_array(F.transform(chars, hash_ngram))

    def hash_occurrences(ngrams: Column) -> Column:
        def hash_runs(bounds: Column) -> Column:
            def hash_run(start: Column, i: Column) -> Column:
                occurrences = F.sequence(F.lit(1), bounds[i + 1] - start)
                return F.transform(occurrences, lambda n: F.xxhash64(ngrams[start], n))

            return F.flatten(
                F.transform(F.slice(bounds, 1, F.size(bounds) - 1), hash_run)
            )

        indices = F.sequence(F.lit(0), F.size(ngrams))
        run_bounds = F.filter(
            indices, lambda i: ~F.get(ngrams, i).eqNullSafe(F.get(ngrams, i - 1))
        )
        return bind_once(run_bounds, hash_runs)

    return F.sort_array(
        bind_once(bind_once(F.split(line, ""), hash_and_sort), hash_occurrences)
    )


def _template_class(line: Column, samples: Column, max_edits: int) -> Column:
    """Return the line's class: its `digest` with the `n_open` mismatches against a sample masked.

    All samples have the line's length. Uses the one with the most mismatches, up to `max_edits`.
    """

    def mask_mismatches(sample: Column) -> Column:
        chars = F.zip_with(
            F.split(line, ""),
            F.split(sample, ""),
            lambda a, b: F.when(a == b, a).otherwise(_WILDCARD),
        )
        return F.array_join(chars, "")

    def to_pattern(masked: Column) -> Column:
        n_wildcards = F.regexp_count(masked, F.lit(_WILDCARD)).alias("n_open")
        return F.struct(n_wildcards, F.sha2(masked, 256).alias("digest"))

    patterns = F.transform(F.transform(samples, mask_mismatches), to_pattern)
    return F.array_max(
        F.filter(patterns, lambda pattern: pattern["n_open"].between(1, max_edits))
    )


def _split_hot_keys(hot_hits: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each hot-key hit with new `keys`, one per prefix n-gram, and its class `pattern`."""
    hits = hot_hits.join(lines, "line_id")
    line = F.col("line")
    is_indexed = F.col("is_indexed")
    sample_hashes = [
        F.when(is_indexed, F.xxhash64(line, F.lit(i)))
        for i in range(_TEMPLATE_SAMPLE_SIZE)
    ]
    samples = F.array(
        *[F.min_by(line, sample_hash) for sample_hash in sample_hashes]
    ).alias("samples")
    # Use unigrams for short lines: edits could change every bigram, but only one character each.
    use_bigrams = F.col("are_pairs")
    sample_ngrams = F.array_distinct(
        F.flatten(F.transform("samples", lambda s: _hash_ngrams(s, use_bigrams)))
    )
    templates = hits.groupBy("key").agg(samples)
    templates = templates.withColumn(
        "are_pairs", F.length(F.col("samples")[0]) > 2 * max_edits
    )
    templates = stored(templates.withColumn("template", sample_ngrams), "templates")

    def order_template_last(ngrams: Column) -> Column:
        return F.concat(
            F.array_except(ngrams, "template"), F.array_intersect(ngrams, "template")
        )

    prefix_length = 1 + max_edits * F.when(use_bigrams, 2).otherwise(1)
    prefix = F.slice(
        bind_once(_hash_ngrams(line, use_bigrams), order_template_last),
        1,
        prefix_length,
    )
    return (
        Groups.of(hot_hits, ["key"], ["line_id"])
        .join(hits, templates)
        .select(
            "line_id",
            "is_indexed",
            F.transform(prefix, lambda ngram: F.xxhash64("key", ngram)).alias("keys"),
            F.when(
                is_indexed, _template_class(line, F.col("samples"), max_edits)
            ).alias("pattern"),
        )
    )


def _members(lines: DataFrame, max_edits: int, crowded_above: int) -> DataFrame:
    """Return the lines that have candidates, with `class_id`, `probe_keys` and `index_keys`."""
    hits = stored(_find_segment_hits(lines, max_edits), "segment-hits")
    candidates = stored(_lines_with_hits(lines, hits), "candidate-lines")
    is_hot = F.col("n_indexed") > crowded_above
    cold_hits = hits.filter(~is_hot).select(
        "line_id", "is_indexed", F.array("key").alias("keys")
    )
    postings = _split_hot_keys(hits.filter(is_hot), candidates, max_edits).unionByName(
        cold_hits, True
    )

    def collect_distinct(keys: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(keys)))

    line_keys = postings.groupBy("line_id").agg(
        collect_distinct(F.col("keys")).alias("probe_keys"),
        collect_distinct(F.when(F.col("is_indexed"), F.col("keys"))).alias(
            "index_keys"
        ),
        F.max("pattern")["digest"].alias("class_id"),
    )
    class_or_line_id = F.coalesce("class_id", F.col("line_id").cast("string"))
    class_id = F.when(F.col("length") <= max_edits, "short").otherwise(class_or_line_id)
    return candidates.join(line_keys, "line_id").withColumn("class_id", class_id)


def _block_counts(postings: DataFrame, tile_lines: int) -> DataFrame:
    """Return block counts for each key with multiple classes, and its `main_class` if one is large.

    Probes and index entries are partitioned into blocks, with separate blocks for the main class.
    """
    index_size = F.sum(F.col("places") * F.col("is_indexed").cast("int")).alias("index")
    per_class = postings.groupBy("key", "class_id").agg(
        F.sum("places").alias("probe"), index_size
    )
    main_class = F.max(
        F.when(F.col("index") > tile_lines, F.struct("index", "probe", "class_id"))
    )
    needs_comparison = (F.count("*") > 1) & (F.sum("index") > 0)
    aggs = {"has_work": needs_comparison, "main_class": main_class["class_id"]}
    for side in ("probe", "index"):
        main_size = null_to_zero(main_class[side])
        aggs[f"main_{side}"] = F.ceil(main_size / tile_lines).cast("int")
        aggs[f"other_{side}"] = F.ceil((F.sum(side) - main_size) / tile_lines).cast(
            "int"
        )
    per_key = per_class.groupBy("key").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return per_key.filter("has_work")


def _build_tiles(members: DataFrame, tile_lines: int) -> DataFrame:
    """Return `probes` and `entries` for each block pair of a key, except within its main class."""
    postings = members.selectExpr(
        "line_id", "class_id", "index_keys", "explode(probe_keys) as key", "length"
    ).selectExpr(
        "key",
        "line_id",
        "class_id",
        "array_contains(index_keys, key) as is_indexed",
        f"1 + length div {_CHARS_PER_OPEN_POSITION} as places",
    )
    block_counts = stored(_block_counts(postings, tile_lines), "line-blocks")
    is_main = F.col("class_id").eqNullSafe(F.col("main_class"))

    def get_block_id(side: str) -> Column:
        """Return the line's block ID, which is negative for the main class."""
        n_blocks = F.when(is_main, F.col(f"main_{side}")).otherwise(
            F.col(f"other_{side}")
        )
        return F.pmod(F.hash("line_id"), n_blocks) - F.when(
            is_main, n_blocks
        ).otherwise(0)

    def get_paired_blocks(side: str) -> Column:
        start = F.when(is_main, 0).otherwise(-F.col(f"main_{side}"))
        end = F.col(f"other_{side}")
        return F.slice(F.sequence(start, end), 1, end - start)

    probe_tiles = F.transform(
        get_paired_blocks("index"), lambda block: F.array(get_block_id("probe"), block)
    )
    entry_tiles = F.transform(
        get_paired_blocks("probe"), lambda block: F.array(block, get_block_id("index"))
    )
    tiles = F.when(
        F.col("is_indexed"), F.array_union(probe_tiles, entry_tiles)
    ).otherwise(probe_tiles)
    tile = F.col("tile")
    assignments = (
        salted_join(postings, block_counts, ["key"], "line_id")
        .withColumn("tile", F.explode(tiles))
        .select(
            "key",
            "tile",
            "line_id",
            (tile[0] == get_block_id("probe")).alias("is_probe"),
            F.when(F.col("is_indexed"), tile[1] == get_block_id("index")).alias(
                "is_entry"
            ),
        )
    )
    member = F.struct(*members.columns)
    # Tiles are small but CPU-heavy, so fix the partition count to stop AQE from coalescing by size.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_members = assignments.join(members, "line_id").repartition(
        n_partitions, "key", "tile"
    )
    return tile_members.groupBy("key", "tile").agg(
        F.collect_list(F.when(F.col("is_probe"), member)).alias("probes"),
        F.collect_list(F.when(F.col("is_entry"), member)).alias("entries"),
    )


def _find_tile_links(max_edits: int) -> Column:
    """Return a tile's cross-class links as structs of `earlier` and `later` line IDs.

    A pair can match on several keys, with either line as the probe, but is emitted only once.
    """

    def find_probe_links(probe: Column) -> Column:
        def is_link(entry: Column) -> Column:
            is_ordered = (probe["length"] > entry["length"]) | (
                probe["line_id"] < entry["line_id"]
            )
            min_shared_key = F.array_min(
                F.array_intersect(probe["probe_keys"], entry["index_keys"])
            )
            is_cross_class = probe["class_id"] != entry["class_id"]
            n_edits = edit_distance(probe["line"], entry["line"], max_edits)
            return (
                is_ordered
                & is_cross_class
                & (min_shared_key == F.col("key"))
                & n_edits.isNotNull()
            )

        def build_link(entry: Column) -> Column:
            endpoints = [
                F.struct(member["first"], member["line_id"])
                for member in (probe, entry)
            ]
            earlier = F.least(*endpoints)["line_id"]
            later = F.greatest(*endpoints)["line_id"]
            return F.struct(earlier.alias("earlier"), later.alias("later"))

        return F.transform(F.filter("entries", is_link), build_link)

    return F.flatten(F.transform("probes", find_probe_links))


class LineLinks:
    """Links between lines within `max_edits` edits of each other.

    `lines` must be materialized and contain distinct, non-empty lines of any length. It needs a
    unique `line_id`, the `line`, its `length`, and a unique sort key `first`. Keys with more than
    `crowded_above` index entries are split, and each tile has about `tile_lines` lines per side.
    These two settings affect performance only, not the resulting links.
    """

    def __init__(
        self,
        lines: DataFrame,
        max_edits: int,
        crowded_above: int = 16,
        tile_lines: int = 64,
    ) -> None:
        self._members = stored(
            _members(lines, max_edits, crowded_above), "line-classes"
        )
        links = F.explode(F.array(_find_tile_links(max_edits))).alias("links")
        self._tile_links = _build_tiles(self._members, tile_lines).select(links)

    def classes(self) -> DataFrame:
        """Return the `class_id` of each candidate `line_id`. All lines in a class are linked."""
        return self._members.select("line_id", "class_id")

    def pairs(self) -> DataFrame:
        """Return each cross-class link once, as its `earlier` and `later` line IDs."""
        return self._tile_links.select(F.inline("links"))

    def per_line(self) -> DataFrame:
        """Return each linked line's `first`, `n_links` and `is_copy` (matches an earlier line)."""
        endpoints, first = F.col("ends"), F.col("first")

        def count_links(line_id: Column) -> Column:
            n_links = F.size(endpoints) - F.size(F.array_remove(endpoints, line_id))
            return F.struct(line_id, n_links, F.array_contains("later", line_id))

        link_counts = F.inline(F.transform(F.array_distinct(endpoints), count_links))
        cross_class_counts = (
            self._tile_links.selectExpr(
                "links.later", "concat(links.earlier, links.later) as ends"
            )
            .select(link_counts.alias("line_id", "n_links", "is_later"))
            .groupBy("line_id")
            .agg(
                F.sum("n_links").alias("n_across"),
                F.bool_or("is_later").alias("is_later"),
            )
        )
        members = self._members.select("line_id", "class_id", first)
        class_stats = members.groupBy("class_id").agg(
            F.count("*").alias("n"), F.min(first).alias("head")
        )
        with_class_stats = salted_join(members, class_stats, ["class_id"], "line_id")
        line_stats = with_class_stats.join(cross_class_counts, "line_id", "left")
        n_links = (F.col("n") - 1 + null_to_zero("n_across")).alias("n_links")
        is_copy = ((F.col("head") < first) | null_to_false("is_later")).alias("is_copy")
        return line_stats.select(first, n_links, is_copy).filter("n_links > 0")
