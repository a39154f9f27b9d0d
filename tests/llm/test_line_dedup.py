import random
from collections import Counter
from functools import cache
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from issuemill.llm import queries
from issuemill.llm.edit_distance import edit_distance
from issuemill.llm.line_dedup import dedup_lines
from issuemill.llm.line_links import LineLinks, _find_segment_hits
from issuemill.operators.groups import SLICE_ROWS_SETTING
from issuemill.storage import scratch
from tests.llm.corpus import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python_udf,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, count_stored_rows, settings


def edited(rng, text, n_edits, alphabet="ab é😀"):
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


@cache
def is_within(one, other, n_edits):
    first_mismatch = next(
        (n for n, (a, b) in enumerate(zip(one, other)) if a != b), None
    )
    if first_mismatch is None:
        return abs(len(one) - len(other)) <= n_edits
    suffix_pairs = [
        (one[first_mismatch + a :], other[first_mismatch + b :])
        for a, b in [(1, 1), (1, 0), (0, 1)]
    ]
    return n_edits > 0 and any(is_within(*pair, n_edits - 1) for pair in suffix_pairs)


def brute_force_line_dedup(rows, max_edits):
    def is_blank(line):
        return not line.strip(" \t\r\f\v")

    lines = {
        line
        for _, text in rows
        for line in (text or "").split("\n")
        if not is_blank(line)
    }
    seen = set()
    for doc_id, text in rows:
        retained_lines = []
        n_exact = 0
        n_near = 0
        n_links = 0
        for line in (text or "").split("\n"):
            if line in seen and not is_blank(line):
                n_exact += 1
                continue
            candidates = lines - {line} if line in lines else ()
            near_duplicates = {
                candidate
                for candidate in candidates
                if is_within(line, candidate, max_edits)
            }
            n_links += len(near_duplicates)
            n_near += bool(near_duplicates & seen)
            retained_lines += [] if near_duplicates & seen else [line]
            seen.add(line)
        yield doc_id, "\n".join(retained_lines), len(
            retained_lines
        ) + n_exact + n_near, n_exact, n_near, n_links


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("aab é😀", k=length)) for length in [0, 1, 3, 9, 90] * 300
    ]
    pairs = [(text, edited(rng, text, rng.randrange(8))) for text in texts] + [
        (None, "a")
    ]
    banded = edit_distance(F.col("a"), F.col("b"), max_edits)
    reference = F.when(F.levenshtein("a", "b") <= max_edits, F.levenshtein("a", "b"))
    results = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(banded, reference)
        .collect()
    )
    assert [row[0] for row in results] == [row[1] for row in results]


@pytest.mark.parametrize("max_edits, forced", [(2, LARGE_SCALE_SETTINGS), (3, {})])
def test_edited_and_templated_lines_match_brute_force(spark, max_edits, forced):
    rng = random.Random(4)
    originals = [prose(rng, rng.choice([1, 2, 5, 20])) for _ in range(25)]
    lines = [edited(rng, rng.choice(originals), rng.randrange(4)) for _ in range(160)]
    lines += [
        f"Posted in the general forum by user {rng.randrange(9999)}" for _ in range(80)
    ]
    texts = ["\n".join(rng.choices([*lines, "", " \t"], k=8)) for _ in range(50)]
    texts.append("Read more\nRead more.\n}\nab\né\nxyz")
    long_text = prose(rng, 5000)
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                long_text,
                f"x{long_text}x",
                f"y{long_text[:900]}y{long_text[900:]}yy",
            ]
        )
    )
    with settings(spark, forced):
        actual = collect_sorted_rows(
            dedup_lines(documents(spark, rows[::-1]), max_edits)
        )
    assert actual == list(brute_force_line_dedup(rows, max_edits))


def make_lines_df(spark, texts):
    rows = [(n, text, len(text), n) for n, text in enumerate(texts)]
    column_names = ["line_id", "line", "length", "first"]
    return spark.createDataFrame(pa.table(list(zip(*rows)), column_names))


def test_classes_and_small_tiles_preserve_all_links_when_hot_keys_are_split(spark):
    rng = random.Random(7)
    originals = ["a", "aba", "abab", "aaaaaaaaaaaa", prose(rng, 6)]
    texts = {edited(rng, text, rng.randrange(5)) for text in originals * 60}
    texts = sorted(
        (texts - {""}) | {f"Row {n % 7} of the table {n // 7}." for n in range(90)}
    )
    all_pairs = combinations(enumerate(texts), 2)
    expected_pairs = [
        (a, b) for (a, text_a), (b, text_b) in all_pairs if is_within(text_a, text_b, 2)
    ]
    links = LineLinks(make_lines_df(spark, texts), 2, crowded_above=0, tile_lines=3)
    classes = collect_sorted_rows(links.classes())
    same_class_pairs = [
        (a, b)
        for (a, class_a), (b, class_b) in combinations(classes, 2)
        if class_a == class_b
    ]
    assert (
        sorted(same_class_pairs + collect_sorted_rows(links.pairs())) == expected_pairs
    )

    n_links = Counter(line_id for pair in expected_pairs for line_id in pair)
    later_ids = {b for _, b in expected_pairs}
    assert collect_sorted_rows(links.per_line()) == [
        (n, n_links[n], n in later_ids) for n in sorted(n_links)
    ]


def test_stored_rows_scale_linearly_with_mutual_near_duplicates(
    spark, tmp_path, monkeypatch
):
    def measure_stored_rows(size):
        texts = [f"The same line, but for {chr(0x4E00 + n)} in it" for n in range(size)]
        monkeypatch.setattr(
            scratch, "_shared_root", lambda _: str(tmp_path / str(size))
        )
        links = LineLinks(make_lines_df(spark, texts), 2)
        assert collect_sorted_rows(links.per_line()) == [
            (n, size - 1, n > 0) for n in range(size)
        ]
        assert links.pairs().isEmpty()
        return count_stored_rows(tmp_path / str(size))

    assert measure_stored_rows(4000) < 2.1 * measure_stored_rows(2000)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "a shared line\nof its own"),
        (5, "a shared line!"),
        (5, "a shared line!"),
    ]
    deduped_df = dedup_lines(documents(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "of its own"),
        *rows[1:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_query_removes_duplicate_lines_without_python_udfs(spark, sample_dir):
    deduped_df = queries.line_dedup(spark, sample_dir)
    originals = load_sample_texts(sample_dir)
    rows = deduped_df.collect()
    retained_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    distinct_lines = {
        line for _, text in originals for line in text.split("\n") if line.strip()
    }
    assert len(rows) == len(originals) and not uses_python_udf(deduped_df)
    assert (
        len(retained_lines)
        == len(set(retained_lines))
        == len(distinct_lines) - sum(row.n_near_removed for row in rows)
    )


def test_hot_key_detection_segments_only_a_sample_of_lines(spark, monkeypatch):
    n_calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counting_key_udf(line_id):
        n_calls.add(1)
        return line_id

    monkeypatch.setattr(
        "issuemill.llm.line_links._segment_key", lambda *_: counting_key_udf("line_id")
    )
    lines = make_lines_df(spark, [f"line {n}" for n in range(2000)])
    with settings(spark, {SLICE_ROWS_SETTING: "500"}):
        _find_segment_hits(lines, max_edits=0)
    assert 0 < n_calls.value < 200
