"""Tests for recurring line templates. All notices, names and addresses here are synthetic."""

import random
import re

import pytest

from gridlark.llm import queries, sql
from gridlark.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    run_sql,
)
from tests.llm.samples import (
    assert_extra_columns_preserved,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)

BODIES = [f"It was {generate_prose(12, seed)}" for seed in range(6)]
PAGES = [
    f"Page {number} of 6\n{body}\nPosted by {name} in the garden forum\n"
    f" \n{number} {number * 7} 0.5\nAccept{whitespace}cookies"
    for number, (body, name, whitespace) in enumerate(
        zip(BODIES, "Abe Ida Oda Eo Bo Wyn".split(), [" ", "  ", "\t"] * 2)
    )
]
CLEAN_PAGES = [
    f"{body}\n \n{number} {number * 7} 0.5" for number, body in enumerate(BODIES)
]


def test_variable_fields_become_wildcards(documents):
    assert_rows_equal(
        find_recurring_templates(documents(PAGES)),
        [
            ("Page <*> of <*>", 6, 6),
            ("Posted by <*> in the garden forum", 6, 6),
            ("Accept cookies", 6, 6),
        ],
    )


def generate_bylines(count, suffix):
    rng = random.Random(count)
    first_names = generate_words(300, 1)
    surnames = generate_words(300, 2)
    return [
        f"Posted by {rng.choice(first_names)} {rng.choice(surnames)} {suffix}\n{i}"
        for i in range(count)
    ]


@pytest.mark.parametrize("count", [100, 1_000, 20_000])
def test_two_word_fields_become_wildcards_at_any_corpus_size(documents, count):
    result = drop_recurring_lines(
        documents(generate_bylines(count, "in the garden forum"))
    )
    assert result.where("n_dropped = 1 AND text = string(doc_id)").count() == count


def test_frequent_template_does_not_mask_rare_template_in_same_leaf(documents):
    texts = [
        *generate_bylines(20_000, "in the garden forum"),
        *generate_bylines(40, "on our kitchen board"),
    ]
    assert_rows_equal(
        find_recurring_templates(documents(texts)).drop("lines"),
        [
            ("Posted by <*> <*> in the garden forum", 20_000),
            ("Posted by <*> <*> on our kitchen board", 40),
        ],
    )


def test_short_and_mostly_variable_lines_get_wildcards_only_if_they_contain_a_word(
    documents,
):
    texts = [
        f"Updated 2024-03-0{i} 07:0{i}\nTel 555 010{i}\nPosted by {name}\n1 | 2 | {i}\n7 8 9"
        for i, name in enumerate(["Abe", "Ida", "Oda"], 1)
    ]
    expected = ["Updated <*> <*>", "Tel <*> <*>", "Posted by <*>", "7 8 9"]
    assert_rows_equal(
        find_recurring_templates(documents(texts)),
        [(template, 3, 3) for template in expected],
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_drops_only_lines_recurring_across_distinct_documents(documents):
    unchanged_texts = [
        None,
        "",
        "\n",
        "echo here\n" * 9,
        *["a text copied\nfour times"] * 4,
        "in two\nx",
        "in two\ny",
    ]
    long_text = "\n".join(
        f"w{word} here\nAccept cookies" for word in generate_prose(15_000, 7).split()
    )
    docs = with_conflicting_columns(
        documents([*PAGES, *unchanged_texts, "Accept cookies", long_text])
    )
    result = drop_recurring_lines(docs)
    actual = result.orderBy("doc_id").select("text", "n_lines", "n_dropped").collect()
    assert actual[:6] == [(text, 6, 3) for text in CLEAN_PAGES]
    assert actual[6:-2] == [
        (text, 0 if text is None else text.count("\n") + 1, 0)
        for text in unchanged_texts
    ]
    assert actual[-2] == ("", 1, 1) and actual[-1].text == long_text.replace(
        "\nAccept cookies", ""
    )
    assert_extra_columns_preserved(result, docs)
    assert not re.search(
        r"lambdafunction\(split\(", get_physical_plan(result.where("text != ''"))
    )


def test_can_keep_first_occurrence_of_each_template(table):
    rows = [
        (5, PAGES[0]),
        (5, PAGES[0]),
        (None, PAGES[1]),
        (5, PAGES[2]),
        (-3, PAGES[3]),
    ]
    result = drop_recurring_lines(
        table(rows, "key int, body string"), TemplateRules(), True, "key", "body"
    )
    expected = [
        (5, CLEAN_PAGES[0]),
        (5, CLEAN_PAGES[0]),
        (None, PAGES[1]),
        (5, CLEAN_PAGES[2]),
        (-3, CLEAN_PAGES[3]),
    ]
    assert_rows_equal(result.select("key", "body"), expected)


def test_parquet_reader_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", 64)
    docs = session.range(1).selectExpr("id AS doc_id", "'One line' AS text")
    assert drop_recurring_lines(docs).select("text").collect() == [("One line",)]
    assert session.conf.get("parquet.hadoop.vectored.io.enabled", None) == "false"
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "64"


def test_empty_input_returns_no_rows(documents):
    assert drop_recurring_lines(documents([])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.texts_without_boilerplate(spark, small_dir).toArrow()
    assert_tables_equal(result, run_sql(small_dir, sql.TEXTS_WITHOUT_BOILERPLATE))
    templates = queries.boilerplate_templates(spark, small_dir).collect()
    assert (
        sum(row.lines for row in templates) == sum(result["n_dropped"].to_pylist()) > 0
    )
