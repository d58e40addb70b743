"""The whole pipeline, stage by stage, over small tables whose texts are invented."""

import os

import corpus_pipeline
import sentencepiece
from paddock.llm.common import stored
from tests.llm.conftest import prose


def test_every_stage_takes_effect(spark, tmp_path):
    passage = " ".join(prose(77, 60))
    texts = {i: " ".join(prose(i, 150, 3000)) for i in range(60)}
    texts |= {i: f"{' '.join(prose(i, 70, 3000))} {passage} {' '.join(prose(i + 500, 70, 3000))}" for i in (60, 61, 62)}
    texts |= {70: texts[0], 71: f"{texts[1]} more", 72: "too short", 73: None, 74: "same words again " * 60}
    rows = [(i, text, "en", "ab"[i % 2], len(text or ""), "x", 1, 2) for i, text in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, words string, starts int, position int"
    spark.createDataFrame(rows, columns).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, str(tmp_path)), "test")
        kept[name] = docs.collect()
        assert name == "tokens" or docs.columns == before.columns
    clean = set(range(63))
    assert {r.doc_id for r in kept["quality rules"]} == clean | {70, 71}
    assert {r.doc_id for r in kept["near duplicates"]} == clean
    cut = {r.doc_id: r.text for r in kept["repeated passages"]}
    assert all(cut[i] == texts[i] for i in range(60)) and all(passage[5:-5] not in cut[i] and len(cut[i]) > 300 for i in (60, 61, 62))
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens = sorted(kept["tokens"], key=lambda r: r.position)
    assert len({r.position for r in tokens}) == len(tokens) == len(kept["source mixture"])
    assert all(r.token_ids == library.encode(cut[r.doc_id]) for r in tokens)
    order = [r.doc_id for r in corpus_pipeline.mixing.training_stream(stored(spark.createDataFrame(kept["repeated passages"], columns), "again")).collect()]
    assert [r.doc_id for r in tokens] == order


def test_one_of_each_pair_stays_where_many_texts_share_a_passage(spark, tmp_path):
    passage, texts = [f"p{i}" for i in range(70)], []
    for i in range(150):
        own = [f"d{i}x{j}" for j in range(30)]
        texts += [" ".join(passage + own), " ".join(passage + [f"e{i}x{j}" for j in range(20)] + own[20:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 300, 2))
