import random
from collections import defaultdict

from geopanel.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    WHITESPACE,
    ascii_lower,
    make_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

NOTICE = "This notice is exactly forty chars long."


def brute_force(rows, min_length=40, min_documents=5):
    def normalize(line):
        return ascii_lower(line.strip(WHITESPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1e99 if doc_id is None else doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or len(doc_ids_by_line[normalize(line)]) < min_documents
            or max(doc_ids_by_line[normalize(line)]) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_duplicate_line_only_in_highest_doc_id(spark):
    rows = [(n, f"own {n}\n{NOTICE}\n\t{NOTICE.upper()} \r") for n in range(5)]
    expected = [*((n, f"own {n}", 3, 2) for n in range(4)), (*rows[4], 3, 0)]
    assert_same_rows(drop_repeated_lines(make_documents(spark, rows)), expected)


def test_threshold_counts_only_distinct_documents(spark):
    rows = [(n, f"{NOTICE}\n{NOTICE}") for n in range(4)] * 3
    assert_same_rows(
        drop_repeated_lines(make_documents(spark, rows)), [(*row, 2, 0) for row in rows]
    )


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = [
        NOTICE,
        NOTICE[1:],
        "É" * 40,
        "é" * 40,
        "😀" * 39,
        f"\xa0{NOTICE}",
        "",
        " " * 50,
    ]
    line_pool += [generate_text(seed, 12) for seed in range(40)]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 7))))
        for n in range(-5, 60)
    ]
    rows += [(70, None), (71, ""), (None, NOTICE), (3, NOTICE), *rows[:4]]
    rows += [(-9, "\n".join(rng.choices(line_pool, k=30_000)))]
    assert_same_rows(
        drop_repeated_lines(make_documents(spark, rows)), brute_force(rows)
    )
    strict_df = drop_repeated_lines(
        make_documents(spark, rows), min_length=0, min_documents=2
    )
    assert_same_rows(strict_df, brute_force(rows, 0, 2))


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = add_conflicting_columns(
        make_documents(spark, [(1, "a\nb")]), "dropped", "lines", "n_lines"
    )
    (row,) = drop_repeated_lines(docs_df).collect()
    assert row.asDict() == {**docs_df.first().asDict(), "n_lines": 2, "n_dropped": 0}


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents(spark, [])).isEmpty()
