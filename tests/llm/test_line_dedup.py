"""Tests for boilerplate removal based on each line's distinct site count."""

from curbcast.llm import frames
from curbcast.llm.jaccard_join import SimilaritySettings
from curbcast.llm.line_dedup import (
    BoilerplateRule,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

THREE_SITE_RULE = BoilerplateRule(min_sites=3)


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", 0)
    cases = [
        (1, "a", "menu\nfirst\n\ntwo sites\nmenu", "first\n\ntwo sites", 2),
        (2, "b", "  menu\r\n\ntwo sites\n", "\ntwo sites\n", 1),
        (3, "c", "menu", "", 1),
        (3, "c", "menu", "", 1),
        (None, None, "two sites\nmenu\nMenu", "two sites\nMenu", 1),
        (5, "c", "\n".join(["own"] * 20_000), "\n".join(["own"] * 20_000), 0),
        *((doc_id, "a", "own", "own", 0) for doc_id in range(10, 30)),
        *((None, "d", text, text, 0) for text in EDGE_CASE_TEXTS),
    ]
    docs = make_documents(
        spark, [(doc_id, text, None, site) for doc_id, site, text, _, _ in cases]
    )
    actual = remove_boilerplate(
        add_conflicting_columns(docs, "n_removed_lines"), THREE_SITE_RULE
    ).toArrow()
    expected = [
        (doc_id, site, cleaned_text, n_removed)
        for doc_id, site, _, cleaned_text, n_removed in cases
    ]
    assert_same_rows(
        collect_rows(actual.select(["doc_id", "source", "text", "n_removed_lines"])),
        expected,
    )
    assert_conflicting_columns_preserved(actual)


def test_default_boilerplate_threshold_is_four_sites(spark):
    expected = {n: f"page {n}\nquoted" if n else "page 0" for n in range(4)}
    docs = make_documents(
        spark,
        [
            (n, f"{text}\nAll rights reserved.", None, f"site{n}")
            for n, text in expected.items()
        ],
    )
    assert (
        dict(collect_rows(remove_boilerplate(docs).select("doc_id", "text")))
        == expected
    )


def test_boilerplate_detection_is_exact_with_low_precision_sketches(spark):
    rule = BoilerplateRule(min_sites=200, sketch_bits=7)
    occurrences = spark.range(1, 500).selectExpr(
        "id as line", "explode(sequence(1000 * id + 1, 1001 * id)) as site"
    )
    actual = collect_rows(find_boilerplate_lines(occurrences.union(occurrences), rule))
    assert sorted(line for line, _, _ in actual) == list(range(200, 500))
    assert all(n_sites == line for line, n_sites, is_exact in actual if is_exact)
    assert any(n_sites != line for line, n_sites, is_exact in actual if not is_exact)


def test_near_duplicate_grouping_preserves_mirrored_body_and_removes_boilerplate(spark):
    article = f"menu\n{prose(1, 100)}"
    pages = [f"menu\n{prose(2, 100)}", "menu\nx"]
    docs = make_documents(
        spark,
        [(n, text, None, f"site{n}") for n, text in enumerate([article] * 3 + pages)],
    )
    actual = dict(
        collect_rows(
            remove_boilerplate(
                docs, THREE_SITE_RULE, copies=SimilaritySettings()
            ).select("doc_id", "text")
        )
    )
    assert actual == {
        0: prose(1, 100),
        1: prose(1, 100),
        2: prose(1, 100),
        3: prose(2, 100),
        4: "x",
    }


def test_handles_empty_input(spark):
    assert remove_boilerplate(make_documents(spark, [])).isEmpty()


def test_removes_any_number_of_distinct_lines_per_document(spark):
    def make_page(count, site):
        return "\n".join(f"shared {count} {i}\n{site} {i}" for i in range(count))

    counts = (1, 2, 3, 4, 7, 8, 9, 50_000)
    docs = make_documents(
        spark,
        [
            (count, make_page(count, site), None, site)
            for count in counts
            for site in "ab"
        ],
    )
    cleaned = remove_boilerplate(docs, BoilerplateRule(min_sites=2)).collect()
    assert sorted(row.n_removed_lines for row in cleaned) == sorted(counts * 2)
    assert all(
        row.text == "\n".join(f"{row.source} {i}" for i in range(row.doc_id))
        for row in cleaned
    )
