"""Tests for the JSON scanner. All inputs, including the malformed ones, are synthetic."""

import json
import random

import pytest

from issuemill.functions.json_scanner import load_json_with_fallback, misfits, scan

JSON_SCALARS = [None, True, False, 0, -12, 0.5, 1e21, "", 'a"\\\n', "é😀", "]},"]


def random_value(rng, depth):
    entries = [
        random_value(rng, depth - 1) for _ in range(rng.randrange(4) if depth else 0)
    ]
    return rng.choice(
        [rng.choice(JSON_SCALARS), entries, dict(zip(["", "é", '"'], entries))]
    )


def refuse(constant):
    raise ValueError(constant)


def test_scanner_matches_strict_parser_on_fuzzed_input():
    rng = random.Random(3)
    for _ in range(6000):
        dump_options = {
            "ensure_ascii": rng.random() < 0.5,
            "indent": rng.choice([None, 1]),
        }
        text = json.dumps(random_value(rng, 3), **dump_options)
        position = rng.randrange(len(text) + 1)
        char = rng.choice(["", *'[]{},:"\\0-.e \t\x0bx'])
        text = text[:position] + char + text[position + rng.randrange(2) :]
        try:
            expected = json.loads(text, parse_constant=refuse)
        except ValueError:
            with pytest.raises(ValueError):
                scan(text)
        else:
            assert json.loads(scan(text).fitted) == expected


def test_open_levels_are_split_into_entries_and_last_duplicate_key_wins():
    text = '{"list": [0], "list": [ {"a": 1, "\\u0061": [2]} , "x" ], "n": 3}'
    parts = scan(text, open_levels=2).parts
    entries = parts["list"].parts.values()
    assert [part.fitted for part in parts.values()] == ["[]", "3"]
    assert [entry.fitted for entry in entries] == ['{"a":[2]}', '"x"']
    assert [text[entry.start : entry.end] for entry in entries] == [text[24:47], '"x"']


def test_unsupported_values_are_listed_by_path_with_raw_text():
    text = '{"f": {"plain": 1, "list": [1E5], "inner": {"deeper": {"n": -2e400}}}}'
    text_by_path = {
        tuple(entry["path"]): entry["text"] for entry in misfits(scan(text), text)
    }
    assert text_by_path == {
        (): text,
        ("f",): text[6:-1],
        ("f", "list"): "[1E5]",
        ("f", "inner"): '{"deeper": {"n": -2e400}}',
        ("f", "inner", "deeper", "n"): "-2e400",
    }


def test_load_handles_deep_nesting_and_long_numbers():
    text = (
        f'{{"total": 3, "deep": {"[" * 200_000}{"]" * 200_000}, "long": {"9" * 5000}}}'
    )
    assert load_json_with_fallback(text)["total"] == 3


def scan_entries(text, **options):
    return [
        entry.fitted for entry in scan(text, open_levels=1, **options).parts.values()
    ]


def test_verbatim_mode_only_preserves_entries_that_need_no_normalization():
    compatible = ['{"a": [1.50, {"b": "]}"}], "c": -3}', "[ ]", "7"]
    assert scan_entries(f"[{' , '.join(compatible)}]", verbatim=True) == compatible
    incompatible = ['{"a": 1, "a": 2}', '{"\\ud800": 1}', "[ 1E5]", f"[ {'9' * 39}]"]
    incompatible += [
        json.dumps({"n" * 10_001: 1}),
        *("[" * n + "]" * n for n in (501, 100_000)),
    ]
    text = f"[{','.join(incompatible)}]"
    assert scan_entries(text, verbatim=True) == scan_entries(text)


@pytest.mark.parametrize(
    "entry", ["[NaN]", "[-Infinity]", "[1,]", "[01]", '["\t"]', '{"a": 1']
)
def test_verbatim_mode_rejects_malformed_entries(entry):
    with pytest.raises(ValueError):
        scan_entries(f"[{entry}]", verbatim=True)
