"""The pipeline's stages on a small stored corpus."""

from __future__ import annotations

import corpus_pipeline
from streakline.llm.tables import DOCUMENTS, documents
from streakline.session import materialize


def test_stages_keep_clean_documents_and_pack_them(spark, tmp_path):
    # Made-up texts and personal data.
    body = "\n".join(f"the river runs under the old stone bridge number {i} and then to the sea" for i in range(12))
    other = "\n".join(f"la maison est sur la colline avec un jardin de {i} arbres et des fleurs" for i in range(12))
    late = " ".join(f"word{i} of the last text" for i in range(60))
    rows = [(1, body, "en", "a", 1), (2, body, "en", "a", 1), (3, other, "fr", None, 1), (4, None, None, "b", None),
            (5, "12345 !!", None, "b", 8), (6, f"{late} ann@mail.org", "en", "c", 1), (7, f"{late} end", "en", "c", 1)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = documents(spark, str(tmp_path)), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[1, 2, 3, 6, 7], [1, 3, 6, 7], [1, 3, 6], [1, 3, 6]]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts[1] == body and texts[3] == other and "ann@mail.org" not in texts[6] and "@" in texts[6]
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {1, 3, 6}
