"""The corpus pipeline from documents to packed sequences, on made-up documents."""

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents():
    """Made-up clean texts, insults of invented words, a near copy, and a passage found twice."""
    rng = np.random.default_rng(3)

    def prose(n, of="w", words=2000):
        return " ".join(f"{of}{k}" for k in rng.integers(0, words, n))
    texts = {n: prose(120) for n in range(200)}
    texts |= {n: prose(60) + " " + prose(20, "grobble", 6) + " " + prose(40) for n in range(200, 280)}
    copy = texts[5].split()
    copy[60] = "changed"
    texts[300] = " ".join(copy)
    passage = prose(60)
    texts[301], texts[302] = f"{prose(50)} {passage} {prose(50)}", f"{prose(50)} {passage} {prose(50)}"
    texts |= {303: None, 304: ""}
    return texts, passage


def test_stages_drop_cut_and_pack(spark, tmp_path, monkeypatch):
    texts, passage = _documents()
    toxic = set(range(200, 280))
    spark.createDataFrame(
        [(n, text, "en" if n % 3 else "de", f"s{n % 2}", len(text or "")) for n, text in texts.items()],
        COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, int(n in toxic)) for n in texts if n < 300],
                          "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "work_root", lambda *_: f"{tmp_path}/work")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    after = [{r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tmp_path}/work/{n}").collect()}
             for n in range(1, 5)]
    clean = {n: text for n, text in texts.items() if n not in toxic}
    assert after[0] == clean
    assert after[1] == {n: text for n, text in clean.items() if n != 300}
    assert after[2].keys() == after[1].keys() == after[3].keys()
    assert passage in after[2][301] and after[2][302].split() == texts[302].replace(passage, "").split()
    assert all(after[2][n] == clean[n] for n in range(200))
    packed = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("doc_tokens"))
    read = {r["doc_id"]: r["count"] for r in
            spark.read.parquet(f"{tmp_path}/work/4").groupBy("doc_id").count().collect()}
    assert {r["doc_id"]: r["n"] // r["doc_tokens"] for r in packed.collect()} == read
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
