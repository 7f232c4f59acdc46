"""Test each corpus pipeline stage on the output of the previous stage."""

import pytest

import corpus_pipeline
from curbcast.llm.frames import stored
from curbcast.llm.queries import LANGUAGE_WEIGHTS, read_corpus_table, standard_tokenizer
from curbcast.sources.tables import table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_rows, to_pandas

FOOTER = "The same words end the pages of many sites."


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Return the input and each stage's output for the sample corpus plus near-duplicates, a footer and edge cases."""
    sample_df = read_corpus_table(spark, data_dir, "documents")
    high_quality_df = sample_df.join(
        read_corpus_table(spark, data_dir, "labels").where("quality = 1"), "doc_id"
    )
    words = (
        high_quality_df.orderBy(high_quality_df.n_chars.desc())
        .first()
        .text.split()[::-1]
    )
    near_duplicates = [
        (-1 - n, " ".join([*words[:200], words[n]]), "en", f"site{n}")
        for n in range(12)
    ]
    pages = [
        (-100 - n, " ".join(words[200 + n :: 12]) + f"\n{FOOTER}", None, f"site{n}")
        for n in range(12)
    ]
    synthetic_df = make_documents(
        spark,
        [*near_duplicates * 2, *pages, *((None, text) for text in EDGE_CASE_TEXTS)],
    )
    docs_df = add_conflicting_columns(
        sample_df.union(synthetic_df), "n_removed_lines", "rate", "copies", "posteriors"
    )
    tables = [docs_df.toArrow()]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        tables.append(docs_df.toArrow())
    return tables


def test_intermediate_stages_preserve_schema(stages):
    for table in stages[1:-1]:
        assert (table.column_names, table.schema.types) == (
            stages[0].column_names,
            stages[0].schema.types,
        )
        assert {
            value
            for name in ("n_removed_lines", "rate")
            for value in table[name].to_pylist()
        } == {"theirs"}
    assert_conflicting_columns_preserved(stages[-1])


def test_filters_documents_by_quality(spark, data_dir, stages):
    labels_pdf = to_pandas(read_corpus_table(spark, data_dir, "labels"))
    retention_rates = (
        labels_pdf.doc_id.isin(stages[1]["doc_id"].to_pylist())
        .groupby(labels_pdf.quality)
        .mean()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_strips_footer_and_removes_near_duplicates(stages):
    filtered_pdf, stripped_pdf, deduped_pdf = (
        table.to_pandas() for table in stages[1:4]
    )
    assert (
        filtered_pdf.text.str.contains(FOOTER).sum() == 12
        and not stripped_pdf.text.str.contains(FOOTER).any()
    )
    assert (stripped_pdf.n_chars == stripped_pdf.text.fillna("").str.len()).all()
    assert stripped_pdf.doc_id.between(-12, -1).sum() == 24
    assert deduped_pdf[deduped_pdf.doc_id.between(-12, -1)].doc_id.tolist() == [-12]
    assert deduped_pdf.text.is_unique and len(deduped_pdf) > 0.8 * len(stripped_pdf)


def test_strips_only_long_footer_from_short_pages_and_near_duplicates(spark, data_dir):
    footer = f"{prose(100, 60)}\n{prose(101, 60)}"
    article = prose(102, 200)
    pages = {n: prose(n, 80) for n in range(12)}
    near_duplicates = {n: f"{article}\nposted by {n}" for n in range(12, 24)}
    docs_df = make_documents(
        spark,
        [
            (n, f"{body}\n{footer}", None, f"site{n % 12}")
            for n, body in (pages | near_duplicates).items()
        ],
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, data_dir)
    assert (
        dict(collect_rows(stripped_df.select("doc_id", "text")))
        == pages | near_duplicates
    )


def test_applies_language_weights_and_tokenizes_all_documents(stages):
    mixed_pdf = stages[4].to_pandas().fillna({"text": ""})
    tokenizer = standard_tokenizer()
    tokens_by_lang = mixed_pdf.text.str.split().str.len().groupby(mixed_pdf.lang).sum()
    assert (tokens_by_lang / tokens_by_lang.sum()).to_dict() == pytest.approx(
        LANGUAGE_WEIGHTS, abs=0.04
    )
    assert sorted(
        tokenizer.decode(ids).decode() for ids in stages[5]["token_ids"].to_pylist()
    ) == sorted(mixed_pdf.text)


def test_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, data_dir, name).limit(0).write.parquet(
            table_path(str(tmp_path), name)
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["token_ids", "n_tokens"]
