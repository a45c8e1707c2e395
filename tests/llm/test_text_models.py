"""Languages, tokens, encoding, toxicity and quality, on small made-up texts and on held-out documents."""

import collections
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from wayline.llm import byte_bpe, language_id, quality_rules, queries, token_count, toxicity
from wayline.llm.text_statistics import text_statistics

ODD_TEXTS = [None, "", "a", "  ", "\n\n x", "日本語 テキスト😀😀 x", "\t\tfoo  bar\x00\x00baz", "it's  we'll", "é" * 50,
             "<|endoftext|>", "ab" * 3000 + " " * 500, "12 345 ²½", "the quick brown fox\n" * 40]


def test_word_likelihood_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba"]
    log_probs = np.log(np.array([[0.1, 0.2, 0.1, 0.2, 0.15, 0.05, 0.1, 0.1]]))
    model = language_id.LanguageModel(pieces, ["xx"], log_probs)
    chance = dict(zip([*pieces, None], np.exp(log_probs[0])))

    def total(word):
        if not word:
            return 1.0
        starts = [n for n in range(1, len(word) + 1) if word[:n] in chance] or [1]
        if word[0] not in chance:
            starts = sorted({1, *starts})
        return sum(chance.get(word[:n], chance[None]) * total(word[n:]) for n in starts)

    for word in ("a", "ab", "abab", "bab", "abzba", "z"):
        assert model.word_scores([word])[0, 0] == pytest.approx(np.log(total("▁" + word)))


def test_languages_of_held_out_documents_and_odd_texts(spark, sf001):
    found = queries.document_languages(spark, sf001).join(queries.read(spark, sf001, "documents"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.95
    docs = queries.read(spark, sf001, "documents")
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    rows = odd.select("text", language_id.language_of(queries.language_model(docs), "text", odd).alias("x")).collect()
    for row in rows:
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.x.language != "und") == lettered and 0 <= row.x.score <= 1
    for nothing in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string")), odd.where("text = ''").withColumn("lang", F.lit("de"))):
        model = language_id.fit_language_model(nothing, ["▁"])
        assert {tuple(r.x) for r in odd.select(language_id.language_of(model, "text", odd).alias("x")).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_token_counts_equal_the_tokenizer(spark, sf001, byte_fallback):
    vocabulary = token_count.read_vocabulary(queries.vocabulary("piece_bpe_32k.model"))
    vocabulary = token_count.UnigramVocabulary(vocabulary.pieces, vocabulary.scores, byte_fallback)
    special = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", 0.0) for i in range(256 * byte_fallback)]
    tokenizer = Tokenizer(models.Unigram(special + list(zip(vocabulary.pieces, vocabulary.scores)), 0, byte_fallback))
    texts = ODD_TEXTS + [r.text for r in queries.read(spark, sf001, "documents").limit(60).collect()]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = {r.text: r.n for r in docs.select("text", token_count.token_count(vocabulary, "text", docs).alias("n")).collect()}
    for text in texts:
        assert counts[text] == (len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), text


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, sf001):
    ranks = byte_bpe.read_ranks(queries.vocabulary("byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD_TEXTS + [r.text for r in queries.read(spark, sf001, "documents").limit(60).collect()]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    bpe = byte_bpe.ByteBpe(ranks)
    ids = docs.select("text", byte_bpe.encoded(bpe, "text", docs).alias("ids"))
    for row in ids.select("text", "ids", byte_bpe.decoded(bpe, "ids", docs).alias("back")).collect():
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    for row in docs.select("text", byte_bpe.round_trip(bpe, "text", docs).alias("x")).collect():
        assert bytes(row.x.ids) == bpe.encode([row.text])[0] and bytes(row.x.decoded) == (row.text or "").encode()


def test_toxic_words_are_found_in_disguise_but_not_in_exceptions(spark, sf001):
    # Made-up lexicon and sentences.
    model = toxicity.ToxicityModel({"scum": 8.0, "clown": 6.0}, ("clownfish",), slope=2.0, offset=-3.0)
    texts = {"you sсum": 1, "SCUM!": 1, "5cum of the earth": 1, "a clown": 1, "a clownfish swims": 0, "discum": 0, "": 0, None: 0}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in docs.select("text", toxicity.toxicity(model, "text", docs).alias("score")).collect():
        assert (row.score >= 0.5) == bool(texts[row.text]), row.text
    found = queries.document_toxicity(spark, sf001)
    joined = found.join(queries.read(spark, sf001, "labels"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in joined]) > 0.9
    empty = toxicity.fit_toxicity(docs.withColumn("doc_id", F.lit(1)), spark.createDataFrame([], "doc_id long, toxic int"))
    assert empty.weights == {}


def test_rare_insults_are_learned_and_common_words_are_not(spark):
    # Made-up insults: one in a third of the toxic texts, one in 20 of 3,000 and one in 3, which chance explains.
    rng = np.random.default_rng(3)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in ("ala", "ori", "une") for c in ("st", "rd", "ng", "mp")]
    rows = []
    for i in range(6000):
        toxic = i % 2
        text = list(rng.choice(words, 30))
        insults = [w for w, often in (("grobling", i % 3 == 0), ("zwackel", 100 <= i < 140), ("quimp", 200 <= i < 206)) if toxic and often]
        rows.append((i, " ".join(text[:15] + insults + text[15:]), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    assert {e for e in model.weights if "grobling".startswith(e)} and {e for e in model.weights if "zwackel".startswith(e)}
    assert len(model.weights) == 2
    new = spark.createDataFrame([(w, f"{' '.join(words[:20])} {w} {' '.join(words[20:30])}") for w in ("zwackel", "grobling", "bala", "quimp")], "w string, text string")
    assert {r.w: r.s >= 0.5 for r in new.select("w", toxicity.toxicity(model, "text", new).alias("s")).collect()} == {
        "zwackel": True, "grobling": True, "bala": False, "quimp": False}


def test_statistics_equal_a_direct_count(spark):
    texts = [None, "", " ", "a b", "a b c", "a a a a", "a\n\na\n a", " \x0b x y z x y z", "<|>\x85 b", "x y z w\nx y z w\nx y z"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in docs.select("text", text_statistics("text").alias("s")).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(windows) if collections.Counter(windows)[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(row.s) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
                                len(lines) - len(set(lines)), len(repeated))


def test_rules_separate_what_thresholds_can(spark):
    rows = [(i, "word" * (1 + i % 3) + " %" * (40 if i % 4 == 0 else 0) + " other" * 0 + "".join(f" w{i}x{k}" for k in range(60)),
             int(i % 4 != 0)) for i in range(400)]
    docs = quality_rules.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    rules = quality_rules.learn_rules(docs)
    assert 1 <= len(rules) <= 2
    assert quality_rules.judged(docs, rules).where("kept != (quality = 1)").count() == 0
    assert quality_rules.learn_rules(docs.where("quality = 1")) == []
    assert quality_rules.learn_rules(docs.limit(0)) == []
