"""End-to-end tests for the corpus queries and pipeline on complete data directories."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    encode_with_reference,
    make_edge_case_rows,
)
from wavetally.llm import queries, queries_sql
from wavetally.llm.slicing import SLICE_BYTES
from wavetally.llm.tokenizing import ID_TYPE
from wavetally.sources.store import TableStore

SQL_BY_QUERY = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES_SQL,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS_SQL,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.quality_scores,
    queries.packed_pieces,
    queries.mixed_documents,
    queries.pseudo_likelihoods,
    queries.token_counts,
    queries.stored_tokens,
    queries.main_texts,
    corpus_pipeline.run,
)


def read_column_by_key(data_dir, table_name, key_column, value_column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_column)
    return dict(
        zip(table[key_column].to_pylist(), table[value_column].to_pylist(), strict=True)
    )


def token_ids_checksum(ids):
    return zlib.crc32(np.array(ids, ID_TYPE))


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_column_by_key(small_dir, "documents", "doc_id", "text")


@pytest.fixture
def empty_dir(small_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    return str(tmp_path)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), SQL_BY_QUERY[query], medium_dir)


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.pseudo_likelihoods,
        queries.token_counts,
        queries.near_duplicates,
    ],
)
def test_invalid_utf8_does_not_drop_rows(spark, empty_dir, query):
    # The first text is deliberately corrupted.
    texts = pa.array([b"bro\xffken \xc3 text", b"sound"]).view(pa.string())
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), f"{empty_dir}/documents.parquet"
    )
    assert sorted(row.doc_id for row in query(spark, empty_dir).collect()) == [1, 2]


@pytest.mark.parametrize(
    ("stage", "n_shuffles"),
    [
        (corpus_pipeline.filter_quality, 0),
        (corpus_pipeline.drop_exact_duplicates, 0),
        (corpus_pipeline.drop_near_duplicates, 0),
        (corpus_pipeline.mix, 1),
        (corpus_pipeline.pack, 1),
    ],
)
def test_only_mixing_and_packing_shuffle_corpus(
    spark, small_dir, store, set_conf, capsys, stage, n_shuffles
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    n_files = spark.sparkContext.defaultParallelism
    docs = store.keep(
        "documents",
        queries.read_table(spark, small_dir, "documents").repartition(n_files),
    )
    stage(spark, docs, small_dir).explain()
    plan = capsys.readouterr().out
    assert (len(re.findall(r"\bExchange ", plan)), plan.count("FileScan")) == (
        n_shuffles,
        1,
    )
    assert not re.search(
        "SinglePartition|BatchEvalPython|CartesianProduct|NestedLoop", plan
    )


def test_quality_predictions_match_held_out_labels(spark, medium_dir):
    labels = read_column_by_key(medium_dir, "labels", "doc_id", "quality")
    scores = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = read_column_by_key(small_dir, "labels", "doc_id", "quality")
    flipped = [
        label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped}),
        tmp_path / "labels.parquet",
    )
    docs = queries.read_table(spark, small_dir, "documents")
    assert queries.fit_quality_model(docs, str(tmp_path)) == queries.fit_quality_model(
        docs, small_dir
    )


def test_packed_piece_checksums_match_token_ids(spark, small_dir, texts):
    ids = {
        doc_id: [*encode_with_reference(queries.BYTE_TOKENIZER, text), 1]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert all(
        piece.ids_crc32
        == token_ids_checksum(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert sum(map(len, ids.values())) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_token_counts(spark, small_dir, texts):
    counts = {
        doc_id: len(encode_with_reference(queries.BYTE_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512, False)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, small_dir), expected)


def test_stored_tokens(spark, small_dir, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*encode_with_reference(queries.WORD_TOKENIZER, text), 2]
        expected.append((doc_id, start, len(ids), token_ids_checksum(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, small_dir), expected)


def test_main_texts_match_article_content(spark, medium_dir):
    def extract_article(markup):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    articles = {
        page_id: extract_article(markup)
        for page_id, markup in read_column_by_key(
            medium_dir, "pages", "page_id", "html"
        ).items()
    }
    actual_df = queries.main_texts(spark, medium_dir).drop("url")
    assert_same_rows(
        actual_df, [(page_id, text, len(text)) for page_id, text in articles.items()]
    )


def test_pipeline_applies_every_stage(spark, medium_dir, store):
    pieces = corpus_pipeline.run(spark, medium_dir, store.folder)
    filtered, exact_deduped, near_deduped, mixed = (
        store.read(name).collect() for name, _ in corpus_pipeline.STAGES[:-1]
    )
    columns = pq.read_schema(f"{medium_dir}/documents.parquet").names
    assert all(
        list(rows[0].asDict()) == columns
        for rows in (filtered, exact_deduped, near_deduped, mixed)
    )

    labels = read_column_by_key(medium_dir, "labels", "doc_id", "quality")
    retained_ids = {row.doc_id for row in filtered}
    assert (
        np.mean([(doc_id in retained_ids) == label for doc_id, label in labels.items()])
        > 0.98
    )
    assert sorted(exact_deduped) == sorted(
        {row.text: row for row in sorted(filtered)}.values()
    )
    assert set(mixed) < set(near_deduped) < set(exact_deduped)
    assert (
        queries.NEAR_DEDUP.components(store.read("near_dedup"))
        .where("n_links > 0")
        .isEmpty()
    )
    assert Counter(
        row.doc_id for row in pieces.where("start = 0").collect()
    ) == Counter(row.doc_id for row in mixed)


def test_pipeline_handles_edge_case_rows_and_extra_columns(spark, empty_dir):
    extras = dict.fromkeys(CLASHING_COLUMNS, "extra")
    rows = [
        {"doc_id": doc_id, "text": text, "source": text and text[:1], **extras}
        for doc_id, text in make_edge_case_rows()
    ]
    pq.write_table(pa.Table.from_pylist(rows), f"{empty_dir}/documents.parquet")
    store = TableStore(spark, f"{empty_dir}/stages")
    pieces = corpus_pipeline.run(spark, empty_dir, store.folder)
    assert [
        store.read(name).count() for name in ("quality", "exact_dedup", "near_dedup")
    ] == [15, 10, 9]
    assert store.read("mixing").columns == list(rows[0])
    assert pieces.where("start = 0").count() == store.read("mixing").count()


def test_stage_limits_arrow_batch_size_unless_already_configured(spark, empty_dir):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = session.range(1000, numPartitions=1).selectExpr(
        "id as doc_id", "repeat('word ', 2000) as text"
    )
    corpus_pipeline.pack(session, docs, empty_dir)
    n_rows, n_bytes = zip(
        *docs.mapInArrow(measure_batches, "n_rows long, n_bytes long").collect(),
        strict=True,
    )
    assert sum(n_rows) == 1000
    assert max(n_bytes) < 1.1 * SLICE_BYTES

    session.conf.set(conf_key, "12345")
    corpus_pipeline.pack(session, docs, empty_dir)
    assert session.conf.get(conf_key) == "12345"
