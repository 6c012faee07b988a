"""Test the corpus pipeline end to end. The corrupted texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from garimpo.llm import queries
from garimpo.llm.tokenizing import load_tokenizer, read_tokenizer_definition
from garimpo.plans.scratch import materialize
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import collect_rows, table, write_table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def store(data_dir, table_name: str, columns: str, rows) -> None:
    schema = StructType.fromDDL(columns)
    write_table(
        data_dir / f"{table_name}.parquet",
        schema,
        [dict(zip(schema.names, row)) for row in rows],
    )


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    texts = {doc_id: prose(doc_id, 150) for doc_id in range(120)}
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "!!! ")
        for doc_id in range(0, 120, 4)
    }
    passage = prose(500, 80)
    texts |= {201: texts[1], 202: prose(501, 3000), 203: prose(501, 3000) + " more"}
    texts |= {205: f"{prose(502, 200)} {passage}", 206: f"{passage} {prose(503, 200)}"}
    store(tmp_path, "documents", DOCS_SCHEMA, texts.items())
    store(
        tmp_path,
        "labels",
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)],
    )

    token_ids = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    tokenizer = load_tokenizer(read_tokenizer_definition(queries.PACKING_TOKENIZER))
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[doc_id][:-1]) for doc_id in token_ids
    }

    deduplicated_text = decoded_texts.pop(206)
    assert (
        deduplicated_text.endswith(prose(503, 200))
        and len(deduplicated_text.split()) < 230
    )
    assert decoded_texts == {
        doc_id: text
        for doc_id, text in texts.items()
        if doc_id % 4 and doc_id not in (201, 203, 206)
    }


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, tmp_path, odd_rows, is_empty
):
    store(tmp_path, "labels", LABELS_SCHEMA, [])
    rows = [] if is_empty else [(*row, None, None, None) for row in odd_rows]
    docs = input_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes

    assert all(
        n_chars == (None if text is None else len(text))
        for text, n_chars in collect_rows(docs, "text", "n_chars")
    )
    assert (
        pack(spark, docs, str(tmp_path)).filter("start = 0").count()
        == docs.count()
        == (0 if is_empty else 14)
    )
