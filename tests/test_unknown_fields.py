"""Tests for rescuing data that does not fit the schema and proposing mappings. All issues are synthetic."""

import json
from decimal import Decimal

from pyspark.sql.types import ArrayType, DoubleType, StructType

from issuemill.operators.pages import get_effective_elements
from issuemill.operators.proposals import propose_mappings
from issuemill.operators.raw_fields import apply_mappings, mapping_problems
from issuemill.operators.rescue import extract_rescued_values
from issuemill.schemas import FIELDS, FLAG, LONG, TEXT, nullable_struct
from tests.builders import comment, make_df, page, make_page_body
from tests.support import get_query_plan, collect_sorted_rows

DATE = "2024-01-31T08:00:00.000+0100"


def make_elements_df(spark, fields_by_project):
    pages = [
        page(
            n,
            make_page_body(
                [{"fields": fields} for fields in fields_list], len(fields_list)
            ),
            project=project,
        )
        for n, (project, fields_list) in enumerate(fields_by_project.items())
    ]
    return get_effective_elements(make_df(spark, "search_pages", pages))


def test_declared_field_is_rescued_only_when_cast_is_lossy(spark):
    custom_schema = nullable_struct(
        points=LONG, cost=DoubleType(), done=FLAG, tags=ArrayType(TEXT)
    )
    lossless_fields = {"points": 3.0, "cost": 0.5, "done": True, "tags": ["a", None]}
    lossy_fields = {"points": 1.5, "cost": 2**53 + 1, "done": [], "tags": "a"}
    elements_df = make_elements_df(spark, {"A": [lossless_fields, lossy_fields]})
    rescued_df = extract_rescued_values(
        elements_df, StructType([*FIELDS, *custom_schema])
    )
    assert collect_sorted_rows(
        rescued_df, "item_index", "field_path", "json_value"
    ) == [
        (1, f"fields.{name}", json.dumps(value))
        for name, value in sorted(lossy_fields.items())
    ]
    assert "Python" not in get_query_plan(rescued_df)


def test_values_exceeding_parser_limits_are_rescued_losslessly(spark):
    long_name = "n" * 60_000
    nested_json = "[" * 5000 + "]" * 5000
    raw_values = {
        "deep": nested_json,
        "huge": "1e400",
        long_name: "[1]",
        "status": f'{{"name":"x","{long_name}":2}}',
    }
    fields_json = ",".join(f'"{key}":{value}' for key, value in raw_values.items())
    body = f'{{"total":1,"issues":[{{"{long_name}":0.10,"fields":{{{fields_json},"summary":"kept"}}}}]}}'
    rescued_df = extract_rescued_values(
        get_effective_elements(make_df(spark, "search_pages", [page(1, body)]))
    )
    rescued_by_path = dict(collect_sorted_rows(rescued_df, "field_path", "json_value"))
    assert Decimal(rescued_by_path.pop(long_name)) == Decimal("0.1")
    assert rescued_by_path == {
        f"fields.{key}": value for key, value in raw_values.items()
    }


def test_proposed_mappings_are_valid_and_render_expected_values(spark):
    deeply_nested = json.loads('{"a":' * 9 + "true" + "}" * 9)
    typical_fields = {
        "due": DATE,
        "teams": [{"name": "Red"}, {"name": "Blue"}],
        "sprints": ["Sprint@1[id=1,name=First,state=OPEN]"],
        "notes": {"count": 1, "entries": [comment("Ann", "hi", DATE)]},
        "deep": deeply_nested,
        "size": {"id": 3, "value": "L", "child": {"value": "XL"}},
        "summary": "mapped already",
    }
    unmappable_fields = {
        "a.b": 1,
        "": 1,
        "blank": "",
        "null": None,
        "numbers": [1],
        "hollow": {"x": {}},
    }
    sparse_fields = {
        "size": {"id": 1, "value": "S"},
        "notes": {"count": 0, "entries": []},
    }
    elements_df = make_elements_df(
        spark,
        {
            "A": [typical_fields, sparse_fields | unmappable_fields],
            "B": [{"summary": 1.50}, 7],
        },
    )
    existing_df = make_df(
        spark, "field_mappings", [(40, "A", "Title", "summary", "fields.summary", None)]
    )

    proposed_df = propose_mappings(elements_df, existing_df)
    assert collect_sorted_rows(
        proposed_df, "mapping_id", "field_path", "transform_name", "n_issues"
    ) == [
        (41, "fields.deep" + ".a" * 9, None, 1),
        (42, "fields.due", "date fix", 1),
        (43, "fields.notes.entries", "latest comment", 1),
        (44, "fields.size.value", None, 2),
        (45, "fields.sprints", "sprint name", 1),
        (46, "fields.teams", "name concat", 1),
        (47, "fields.summary", None, 1),
    ]
    mappings_df = existing_df.union(proposed_df.drop("n_issues"))
    cells = collect_sorted_rows(
        apply_mappings(elements_df, mappings_df).filter("item_index = 0"),
        "mapping_id",
        "cell",
    )
    formatted_date = "31/01/2024 08:00:00"
    expected = [
        "mapped already",
        "true",
        formatted_date,
        f"[Ann, {formatted_date}] hi",
        "L",
        "First",
        "Red,Blue",
        "1.5",
    ]
    assert cells == list(enumerate(expected, 40))
    assert mapping_problems(mappings_df, elements_df).isEmpty()
    assert propose_mappings(elements_df, mappings_df).isEmpty()
