"""Ranked search, importance resampling and vocabulary pieces against brute force and the tokenizer's own results.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from facetflow.llm import ranking, resampling, sentencepieces

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", "  ", "...", "one", "x" * 5000, "b " * 3000, "a a B c\td", "a a B c\td", "É é a", "ß, a"]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    common, rare = list("abcdefgh"), [f"w{k}" for k in range(400)]
    texts = [*ODD, *(" ".join(draw.choices(common, k=draw.randint(1, 40)) + draw.choices(rare, k=draw.randint(0, 8))) for _ in range(500))]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # `score`, `rank` and `block` are columns of the input that share a name with results or working columns.
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, score string, rank int, block int").repartition(6).persist()


def best_by_hand(rows, query, best):
    counts = {k: Counter(words(x)) for k, x in rows}
    sizes = {k: sum(c.values()) for k, c in counts.items()}
    n, total, scores = sum(x > 0 for x in sizes.values()), sum(sizes.values()), Counter()
    for word in set(words(query)):
        having = [k for k, c in counts.items() if word in c]
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(having) + 1)))
        for k in having:
            tf = counts[k][word]
            scores[k] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * sizes[k] * n // total)))
    return sorted(((-v, k) for k, v in scores.items() if v > 0))[:best]


@pytest.mark.parametrize("known", [0, 1000])  # all words of the documents indexed, or only those asked for
def test_search_equals_brute_force(spark, docs, rows, monkeypatch, known):
    monkeypatch.setattr(ranking, "BUNDLE", 7)
    monkeypatch.setattr(ranking, "BLOCK", 30)
    monkeypatch.setattr(ranking, "KNOWN", known)
    queries = [None, "", "a", "nowhere", "a a b w1 w2 w3", "w7", *(x for _, x in rows[20:50])]
    table = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    got = {(r["item_id"], r["rank"]): (-r["score"], r["doc_id"]) for r in ranking.search(docs, table, best=5).collect()}
    assert got == {(k, n): x for k, query in enumerate(queries) for n, x in enumerate(best_by_hand(rows, query, 5), 1)}


def test_search_with_repeated_and_missing_ids(spark, docs):
    some = docs.filter("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long"))
    queries = spark.createDataFrame([(1, "c d"), (1, "c d"), (None, "c d")], "item_id int, text string")
    got = ranking.search(some.union(some).union(docs.filter("doc_id = 5")), queries).collect()
    assert Counter((r["item_id"], r["rank"], r["doc_id"]) for r in got) == {(1, 1, None): 2, (1, 2, None): 2, (None, 1, None): 1, (None, 2, None): 1}
    assert ranking.search(docs.limit(0), queries).count() == ranking.search(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_weights_equal_brute_force(spark, docs, rows, longest):
    def counted(text):
        own = words(text)
        return Counter(crc32(" ".join(own[at : at + n]).encode()) % 50 for n in range(1, longest + 1) for at in range(len(own) - n + 1))

    wanted = ["a b w1 w2", "w3 a a", None]
    corpus, target = sum((counted(x) for _, x in rows), Counter()), sum(map(counted, wanted), Counter())
    all_corpus, all_target = sum(corpus.values()), sum(target.values())
    gain = [math.floor(1000 * math.log((target[b] + 1) * (all_corpus + 50) / ((corpus[b] + 1) * (all_target + 50)))) for b in range(50)]
    got = resampling.weigh(docs, spark.createDataFrame([(x,) for x in wanted], "text string"), longest=longest, buckets=50)
    assert got.columns == [*docs.columns, "n_words", "n_features", "weight"]
    for r in got.collect():
        own = counted(r["text"])
        assert (r["n_words"], r["n_features"], r["weight"]) == (len(words(r["text"])), own.total(), sum(gain[b] * n for b, n in own.items()))


def test_noise_depends_on_id_and_seed(spark):
    h = int(sha256(b"7:12").hexdigest()[:8], 16)
    got = spark.createDataFrame([(12,)], "doc_id long").select(resampling.noise(7)).head()[0]
    assert got == math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


@pytest.mark.parametrize("spread", [1, 3, 10**6])  # all scores equal, large ties, hardly any ties
def test_draw_takes_the_highest_scores(spark, spread):
    draw = random.Random(5)
    table = [(k, draw.randint(15, 60), draw.randrange(spread)) for k in range(3000)]
    scored = spark.createDataFrame(table, "doc_id long, n_words long, score long").repartition(7)
    able = sorted((r for r in table if r[1] >= 20), key=lambda r: (-r[2], r[0]))
    want = {r[0]: k for k, r in enumerate(able[: len(able) // 10], 1)}
    got = resampling.resample(scored, 0.1, 20).collect()
    assert len(got) == 3000 and {r["doc_id"]: r["rank"] for r in got if r["rank"]} == want


def test_a_bracket_that_misses_is_widened(spark):
    scores = spark.range(10_000).select(F.col("id").alias("score"))
    low, high, above = resampling.bracket(scores, 9_000, 10_000, accuracy=5)
    assert low <= 1_000 <= high and above == 9_999 - high


def test_draw_from_few_repeated_or_no_rows(spark):
    same = spark.createDataFrame([(1, 30, 5)] * 8 + [(None, 30, 5)] * 12, "doc_id long, n_words long, score long")
    assert sorted((r["rank"], r["doc_id"]) for r in resampling.resample(same, 0.5, 20).collect() if r["rank"]) == [(k, 1 if k < 9 else None) for k in range(1, 11)]
    for none in (same.limit(0), same.limit(3), same.withColumn("n_words", F.lit(1))):
        assert resampling.resample(none, 0.1, 20).filter("rank is not null").count() == 0


@pytest.fixture(scope="module")
def model():
    return sentencepieces.read_model()


def with_rules(model, name, single_spaces):
    """The model with one of the public character maps; a later part of a message replaces an earlier one."""
    spec = SentencePieceNormalizer(rule_name=name).serialized_normalizer_spec() + b"\x18\x01\x20" + bytes([single_spaces])
    size, left = b"", len(spec)
    while left > 127:
        size, left = size + bytes([left & 127 | 128]), left >> 7
    return model + b"\x1a" + size + bytes([left]) + spec


@pytest.mark.parametrize("rules", [None, ("nmt_nfkc", 0), ("nmt_nfkc", 1), ("nfkc_cf", 1)])
def test_pieces_equal_the_tokenizers(model, rules):
    draw = random.Random(1)
    texts = [*ODD, "<s></s>", "\x00a", *("".join(draw.choices("aA \t\n ééﬁ½ｈ日ﾊﾞ゙　​̀한ㅏ①ﷺb.▁😀", k=draw.randint(0, 30))) for _ in range(2000))]
    own = with_rules(model, *rules) if rules else model
    codec, tokenizer = sentencepieces.Codec(own), SentencePieceProcessor(model_proto=own)
    found = codec.encode(pa.array(texts, pa.string()))
    want = [tokenizer.encode(x or "", add_bos=True, add_eos=True) for x in texts]
    assert [ids.tolist() for ids, _, _ in found] == want
    assert codec.decode([ids for ids, _, _ in found]) == [tokenizer.decode(x) for x in want]
    for text, (_, starts, ends) in zip(texts, found, strict=True):
        assert (starts <= ends).all() and ends[-1] == len((text or "").encode())
        if not rules:  # without a character map, pieces follow each other without gap or overlap
            assert starts[2:-1].tolist() == ends[1:-2].tolist() and (len(ends) < 3 or ends[-2] == ends[-1])


def test_spans_lead_to_the_original_bytes(model):
    text = "ﬁ  ｈé"
    codec = sentencepieces.Codec(with_rules(model, "nmt_nfkc", 1))
    ((ids, starts, ends),) = codec.encode(pa.array([text]))
    pieces = [(codec.whole.id_to_piece(int(k)), text.encode()[a:b].decode()) for k, a, b in zip(ids, starts, ends, strict=True)]
    assert pieces == [("<s>", ""), ("▁fi", "ﬁ"), ("▁h", "  ｈ"), ("é", "é"), ("</s>", "")]  # the space left out lies inside a span


def test_encode_and_decode_tables(docs, rows, model):
    coded = sentencepieces.encode(docs.withColumn("ids", F.lit(1)), model)
    assert coded.columns == [*docs.columns, "ids", "starts", "ends"]
    got = sentencepieces.decode(coded, model).collect()
    assert len(got) == len(rows) and all(r["decoded"] == (r["text"] or "") for r in got)
    assert sentencepieces.encode(docs.limit(0), model).count() == 0
