"""The corpus operators against brute force, exact round trips and held-out rows, on small built tables.

All texts, personal data and licence mentions here are made up for the tests.
"""

import re
import time
from base64 import b64encode
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from facetflow.llm import decontamination, fingerprints, language, licenses, maintext, mixing, nearcopies, pseudonyms, repeats, sequences
from facetflow.llm.bytetext import PRINTED, WORDLIKE, Texts
from facetflow.llm.commonprefixes import starts_again
from facetflow.llm.components import connected_components
from facetflow.llm.ordering import running_total
from facetflow.llm.pageblocks import blocks
from facetflow.llm.permutation import permute, round_keys

ODD = [None, "", " ", "one", "A b", "x" * 5000, "é ü ß ", "the same text again", "the same text again", "\t\n", "1234 ... !!", "end "]
DOCS = "doc_id long, text string, lang string, source string, score string"


def words(draw: np.random.Generator, n: int) -> str:
    return " ".join("".join(draw.choice(list("abcdeéf"), draw.integers(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(4)
    shared = [words(draw, 60) for _ in range(4)]
    out = [*ODD]
    for k in range(60):
        copy = shared[k % 4].split()
        for at in draw.integers(0, 60, k % 3):
            copy[at] = "changed"
        out.append(" ".join([*copy, *([words(draw, 30)] if k % 5 == 0 else [])]))
    return [*out, *(words(draw, int(n)) for n in draw.integers(1, 80, 40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, x, "en", f"s{k % 3}" if k % 7 else None, "kept") for k, x in enumerate(texts)]
    rows += [rows[-1], (None, "no id", None, "s1", "kept")]
    return spark.createDataFrame(rows, DOCS).repartition(5).persist()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("inside", "pattern"), [(PRINTED, r"[^\x20\x09-\x0D]+"), (WORDLIKE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_agree_with_their_pattern(texts, inside, pattern):
    found = Texts.of(pa.array(texts)).lower()
    starts, ends, bounds = found.words(inside)
    raw = found.data.tobytes()
    for i, text in enumerate(texts):
        own = [raw[a:b].decode() for a, b in zip(starts[bounds[i] : bounds[i + 1]], ends[bounds[i] : bounds[i + 1]], strict=True)]
        assert own == re.findall(pattern, lowered(text))


def test_equal_spans_have_equal_hashes():
    found = Texts.of(pa.array(["abcabc", "zabc"]))
    a, b, c, d = found.hashes(np.array([0, 3, 7, 1]), np.array([3, 6, 10, 4]))
    assert a == b == c != d


@pytest.mark.parametrize("unit", ["a1", "7", "0f3a9Bc", "a.b%+", "x@", "1.2.3.", "AB12"])
def test_long_unbroken_text_is_read_quickly(unit):
    """Made-up encoded data of a million characters, with and without a mail address at its end."""
    for end in ("", "@made-up.example"):
        text = unit * (1_000_000 // len(unit)) + end
        started = time.perf_counter()
        _, kinds = pseudonyms.Pseudonyms("key").replace(text)
        assert time.perf_counter() - started < 5
        assert ("email" in kinds) == bool(end and unit != "x@")


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 4097])
def test_permutation_is_one_to_one_and_reversible(n):
    out = permute(np.arange(n), n, round_keys("key"))
    assert sorted(out.tolist()) == list(range(n))
    assert permute(out, n, round_keys("key"), back=True).tolist() == list(range(n))


def test_running_total_crosses_partitions(spark):
    rows = [(None if k % 5 == 0 else "ab"[k % 2], k, k % 4) for k in range(300)]
    got = running_total(spark.createDataFrame(rows, "g string, at long, n long"), ["g", "at"], "n", "before", "g").collect()
    sums: Counter = Counter()
    want = {}
    for g, at, n in rows:
        want[at] = sums[g]
        sums[g] += n
    assert {r["at"]: r["before"] for r in got} == want


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 50), (50, 70), (70, 100), (200, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == dict.fromkeys(range(1, 41), 1) | dict.fromkeys([50, 70, 100], 50)


def test_mix_reaches_targets(spark, docs, none):
    sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    rows = mixing.mix(sizes, [3, 1, 2]).collect()
    by: dict = {}
    for r in rows:
        one = by.setdefault(r["source"], Counter(target=r["target"], most=2 * r["source_size"]))
        one["taken"] += r["taken"]
    assert all(abs(x["taken"] - x["target"]) <= 1 and x["target"] <= x["most"] for x in by.values())
    assert sum(x["target"] for x in by.values()) == pytest.approx(1.5 * sum(x["most"] / 2 for x in by.values()))
    served = sorted((r for r in rows if r["taken"]), key=lambda r: r["position"])
    assert [r["position"] for r in served] == np.cumsum([0, *(r["taken"] for r in served)])[:-1].tolist()
    assert [r["finish"] for r in served] == sorted(r["finish"] for r in served)
    assert mixing.mixed(docs, [3, 1, 2]).columns == docs.columns
    assert mixing.mix(none.select("doc_id", "source", F.lit(1).alias("size")), [1]).count() == 0


def test_licenses_with_further_notices(spark):
    own = "The Example Foundation lets everyone read, print and share this text, as long as its authors are named"
    rows = [(1, f"Intro. {own.upper()}. Outro"), (2, " ".join(own.split()[:12])), (3, " ".join(own.split()[:7])), (4, licenses.NOTICES["isc"]), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs, notices={"example": own}).collect()}
    assert got == {1: "example", 2: "example", 3: "", 4: "isc", 5: ""}
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs, notices={"isc": own}).collect()}
    assert got == {1: "isc", 2: "isc", 3: "", 4: "", 5: ""}
    assert {r["labels"] for r in licenses.scan_licenses(docs.filter("doc_id < 4")).collect()} == {""}
    with pytest.raises(ValueError, match="fewer than"):
        licenses.scan_licenses(docs, notices={"short": "all rights reserved"})


def test_licenses(spark, none):
    rows = [
        (1, "Under the MIT License; see the GNU General Public License, or the gnu general public license."),
        (2, "x " + licenses.NOTICES["bsd"].upper() + " y"),
        (3, None),
        (4, "A general public license, apaches license CC"),
        (5, "BY cc by"),
    ]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][2:] == (16, 3, 2, 12, "gpl,mit", "gpl,mit", 1.0)
    assert (got[2]["labels"], got[2]["base_labels"], got[2]["score"], got[2]["first_word"]) == ("bsd", "", 1.0, None)
    assert got[3][2:] == (0, 0, None, None, "", "", 0.0)
    assert (got[4]["n_base"], got[5]["n_base"], got[5]["first_word"]) == (0, 1, 1)
    assert licenses.scan_licenses(none).count() == 0


def test_notice_after_a_fragment_of_itself_is_found(spark):
    notice = licenses.NOTICES["mit-text"].split()
    end, start = " ".join(notice[-8:]), " ".join(notice[:30])
    rows = [(1, f"{end} x {' '.join(notice)}"), (2, f"{end} x {start} y {' '.join(notice[30:])}"), (3, f"{end} x {end}")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(got[k]["labels"], got[k]["score"]) for k in (1, 2)] == [("mit-text", 1.0)] * 2
    assert (got[3]["labels"], round(got[3]["score"] * len(notice))) == ("", 8)


def repeated(raw: list[bytes], length: int) -> list[tuple[int, str]]:
    seen = Counter(x[i : i + length] for x in raw for i in range(len(x) - length + 1))
    out = []
    for x in raw:
        gone = np.zeros(len(x), bool)
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((int(gone.sum()), sha256(np.frombuffer(x, np.uint8)[~gone].tobytes()).hexdigest()))
    return out


def test_transform_finds_all_repeated_strings():
    draw = np.random.default_rng(2)
    for _ in range(60):
        data = draw.choice([97, 98], int(draw.integers(2, 300))).astype(np.uint8)
        data = np.concatenate([data, data[: draw.integers(0, len(data))]])
        raw, length = data.tobytes(), int(draw.choice([9, 17, 40]))
        counted = np.arange(len(raw)) + length <= len(raw)
        seen = Counter(raw[i : i + length] for i in np.flatnonzero(counted))
        assert starts_again(data, counted, length).tolist() == [bool(c) and seen[raw[i : i + length]] > 1 for i, c in enumerate(counted)]


@pytest.mark.parametrize("together", [4096, 1])
def test_repeats_are_removed_to_the_byte(spark, docs, none, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = [(r["text"] or "").encode() for r in docs.collect()] + [b"ab" * 300, b"ab" * 99]
    built = spark.createDataFrame([(k, x.decode()) for k, x in enumerate(rows)], "doc_id long, text string")
    got = repeats.remove_repeats(built).orderBy("doc_id").collect()
    assert [(r["n_removed"], sha256(r["kept"]).hexdigest()) for r in got] == repeated(rows, 200)
    assert repeats.remove_repeats(none).count() == 0


def test_near_copies_agree_with_all_pairs(docs, none):
    sets, rows = {}, {r["doc_id"]: r for r in nearcopies.group_near_copies(docs).collect()}
    for r in docs.filter("doc_id is not null").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(r["text"]))
        sets[r["doc_id"]] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {k: (len(sets[k]), group[k]) for k in sets} == {k: (r["n_shingles"], r["component_id"]) for k, r in rows.items() if k is not None}
    assert len(set(group.values())) < len(group) - 30
    once = nearcopies.one_of_each(docs, nearcopies.group_near_copies(docs))
    assert sorted(r["doc_id"] for r in once.filter("doc_id is not null").collect()) == sorted(set(group.values()))
    assert nearcopies.group_near_copies(none).count() == 0


def test_copies_among_texts_with_the_same_boilerplate_are_linked(spark):
    shared = [f"common{k}" for k in range(200)]
    rows = [(i, " ".join([*shared, *(f"alone{i}x{k}" for k in range(30))])) for i in (-1, 2000)]  # the first and last have no copy
    for k in range(200):
        own = [f"own{k}x{i}" for i in range(30)]
        rows.append((k, " ".join(shared + own)))  # any two overlap by 77%, those with the same words of their own by 82%
        rows.append((1000 - k, " ".join(shared + own[:8] + [f"new{k}x{i}" for i in range(22)])))
    found = nearcopies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: min(i, 1000 - i) if 0 <= i <= 1000 else i for i, _ in rows}


def test_signature_estimates_overlap():
    draw = np.random.default_rng(1)
    one = draw.integers(0, 1 << 63, 400).astype(np.uint64)
    sets = [one, np.concatenate([one[:300], draw.integers(0, 1 << 63, 100).astype(np.uint64)]), one[:3]]
    found = nearcopies.super_minhash(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 200)
    assert np.mean(found[0] == found[1]) == pytest.approx(0.6, abs=0.12)
    assert (found[2] >> np.uint64(56)).max() < 200


def test_benchmark_matches(spark, docs, none):
    line = next(r["text"] for r in docs.collect() if r["text"] and len(r["text"].split()) > 70)
    items = spark.createDataFrame([(1, " ".join(line.split()[5:20])), (10, "the SAME text"), (2, None), (3, "...")], "item_id long, text string")
    phrases = decontamination.Phrases.of(items, "item_id", "text")
    got = {r["doc_id"]: r for r in decontamination.match_benchmark(docs, phrases).collect()}
    assert (got[7]["n_words"], got[7]["n_hit"], got[7]["items"]) == (4, 3, ["10"])
    assert [(r["n_hit"], r["items"]) for r in got.values() if r["text"] == line] == [(15, ["1"])]
    assert got[0]["n_words"] == got[0]["n_hit"] == 0
    assert all(r["n_near"] > 0 for r in got.values() if r["n_hit"])
    assert decontamination.match_benchmark(none, phrases).count() == 0
    assert decontamination.match_benchmark(docs, decontamination.Phrases.of(items.limit(0), "item_id", "text")).filter("n_hit > 0").count() == 0


def test_short_benchmark_items_drop_only_their_own_copies(tmp_path, spark):
    long = "which of these rivers is the longest one in the north of the country"
    items = [(1, "New York"), (2, "yes"), (3, long), (4, "name the two largest moons of planet Mars")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["She said yes and moved to New York.", f"Quiz: {long}?", "new york!", "Please name the two largest moons of planet Mars, and then some more about each of them", "none", None]
    kept = corpus_pipeline.keep_uncontaminated(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5]


def test_benchmark_items_without_a_name_are_matched(spark, docs):
    for names in ([None], [None, 1]):
        items = spark.createDataFrame([(x, "the SAME text") for x in names], "item_id long, text string")
        got = decontamination.match_benchmark(docs, decontamination.Phrases.of(items, "item_id", "text")).filter("doc_id = 7").head()
        assert (got["n_hit"], got["items"]) == (3, ["1"] if 1 in names else [])


def test_sequences_hold_every_document_once(tmp_path, spark, docs, none):
    ranks = tmp_path / "ranks"  # a vocabulary of single bytes
    ranks.write_text("\n".join(f"{b64encode(bytes([k])).decode()} {k}" for k in range(256)))
    made = sequences.materialize(docs, str(ranks), length=64, shards=7, folder=str(tmp_path / "shards"))
    rows = made.orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows))) and len({r["shard"] for r in rows}) == 7
    assert sum(r["n_tokens"] for r in rows) == sum(len(r["text"].encode()) + 1 for r in docs.collect() if r["text"])
    read = list(sequences.read_from(made, 0, 64))
    assert len(read) == len(rows) and {len(x) for x in read} == {64}
    for r, tokens in zip(rows, read, strict=True):
        with open(r["file"], "rb") as file:
            file.seek(r["offset"])
            assert file.read(128) == tokens.tobytes()
    for slot in (1, 11, len(rows) - 1, len(rows)):  # a reader that goes on
        assert np.array_equal(list(sequences.read_from(made, slot, 64)), read[slot:])
    again = sequences.materialize(docs, str(ranks), length=64, shards=2)
    assert np.array_equal(list(sequences.read_from(again, 0, 64)), read)
    other = sequences.materialize(docs, str(ranks), length=64, key="another order")
    assert sorted(x.tobytes() for x in sequences.read_from(other, 0, 64)) == sorted(x.tobytes() for x in read)
    assert not np.array_equal(list(sequences.read_from(other, 0, 64)), read)
    whole = set()
    for tokens in read:
        whole |= {x[1:].astype(np.uint8).tobytes().decode() for x in np.split(tokens, np.flatnonzero(tokens == 256))[1:-1]}
    assert whole - {""} <= {r["text"] for r in docs.collect()}
    assert sequences.materialize(none, str(ranks)).count() == 0


PAGE = """<html><head><title>no</title><script>var a="<p>no</p>";</script></head><body><{0}><ul><li><a href="/x">Home</a><li><a href="/y">News</a></ul></{0}>
<div class="ad">Buy the best {1} today.</div><article><h1>About {1}</h1><p>A <b>bold</b>&nbsp;claim &amp; more,
told in {1} words.<br>Second line.<p>The end of {1}.</article><footer>All rights reserved.</footer>"""


@pytest.mark.parametrize(
    "start",
    [
        "<head><title>no</title><script>var a='<p>no</p>';</script><body>",
        "<head><meta charset=utf-8><!-- <p>no</p> --><link rel=x href=y>",
        "<head><title>no</title></head><body><svg width='1'/>",
        "<head><style>p {}</style></head><svg><text>no</text></svg>",
        "<head><title>no</title><script>no</head><body>",
    ],
)
def test_text_after_an_open_head_or_empty_drawing_is_kept(start):
    found = blocks(f"<html>{start}<article><p>One.<p>Two.</article>")
    assert [b.text for b in found] == ["One.", "Two."]
    assert not {"head", "svg"} & {x for b in found for x in b.path}


def test_main_text_on_unseen_pages(spark):
    found = blocks(PAGE.format("nav", "fish"))
    assert [b.text for b in found][3:6] == ["About fish", "A bold claim & more, told in fish words. Second line.", "The end of fish."]
    model = maintext.Labeller.train([blocks(PAGE.format("nav", x)) for x in ("cats", "old dogs", "the sea")], steps=120)
    rows = [(1, PAGE.format("menu", "fish")), (2, None), (3, ""), (4, "<p")]
    got = {r["page_id"]: r["text"] for r in maintext.extract(spark.createDataFrame(rows, "page_id long, html string"), model).collect()}
    assert got[1] == "About fish\nA bold claim & more, told in fish words. Second line.\nThe end of fish."
    assert got[2] == got[3] == ""


def test_pseudonyms_keep_format_and_links(spark, none):
    text = "Card 4111-1111-1111-1111, again 4111111111111111; not 4111111111111112. Born 1999-02-28 or 30.02.1999, ann.b@mail.example, 10.0.0.7, version 1.2"
    rows = [(1, text), (2, "4111 1111 1111 1111"), (3, None), (4, "nothing")]
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "secret").collect()}
    new = got[1]["text"]
    card = re.search(r"again (\d{16});", new)[1]
    assert card != "4111111111111111"
    assert pseudonyms.luhn(card)
    assert re.sub(r"\D", "", new.split(",")[0]) == card == got[2]["text"].replace(" ", "")
    assert len(new) >= len(text) - 8
    assert all(x in new for x in ("4111111111111112", "30.02.1999", "@mail.example", "version 1.2"))
    assert not any(x in new for x in ("1999-02-28", "ann.b", "10.0.0.7"))
    assert got[1]["kinds"] == "address,card,date,email"
    assert (got[3]["text"], got[3]["n_replaced"], got[4]["text"]) == (None, 0, "nothing")
    assert pseudonyms.pseudonymize(none, "k").count() == 0


@pytest.mark.parametrize(
    ("text", "value", "kind"),
    [
        ("4111 1111 1111 1111 12/25", "4111 1111 1111 1111", "card"),
        ("4111-1111-1111-1111 123", "4111-1111-1111-1111", "card"),
        ("No 12 4111111111111111 7", "4111111111111111", "card"),
        ("1235 4111 1111 1111 1111 12", "4111 1111 1111 1111", "card"),
        ("3782 822463 10005 12/25", "3782 822463 10005", "card"),
        ("DE89370400440532013000 BIC COBADEFFXXX", "DE89370400440532013000", "account"),
        ("DE89 3704 0044 0532 0130 00 EUR 250", "DE89 3704 0044 0532 0130 00", "account"),
        ("NR12 DE89 3704 0044 0532 0130 00 EUR", "DE89 3704 0044 0532 0130 00", "account"),
        ("212-555-0142 1234", "212-555-0142", "phone"),
    ],
)
def test_values_beside_other_words_are_replaced(text, value, kind):
    names = pseudonyms.Pseudonyms("secret")
    alone = names.replace(value)
    assert alone[0] != value
    assert names.replace(text) == (text.replace(value, alone[0]), [kind]) == (text.replace(value, alone[0]), alone[1])


def test_dates_with_slashes_are_read_in_either_order():
    def days(text, order):
        new, kinds = pseudonyms.Pseudonyms("secret").replace(text)
        assert set(kinds) == {"date"}
        return [pseudonyms.place_of(x, order) for x in new.split()]

    assert days("25/12/2020 05/03/2020", "%d/%m/%Y") == days("2020-12-25 2020-03-05", "%Y-%m-%d")
    assert days("12/25/2020 03/05/2020", "%m/%d/%Y") == days("2020-12-25 2020-03-05", "%Y-%m-%d")
    assert days("03/05/2020", "%m/%d/%Y") == days("05.03.2020", "%d.%m.%Y")
    assert pseudonyms.Pseudonyms("secret").replace("30/02/2020 13/13/2020") == ("30/02/2020 13/13/2020", [])


def test_lists_of_numbers_are_not_searched_for_cards():
    names = pseudonyms.Pseudonyms("secret")
    for numbers in (range(2, 60), range(1950, 2020)):
        text = " ".join(map(str, numbers))
        assert not any(names.written_card(m) for m in pseudonyms.CANDIDATE.finditer(text))


def test_language_of_held_out_texts(spark, docs, none):
    draw = np.random.default_rng(8)
    made = {"aa": ["lomi", "kela", "sutu", "mirano", "pelo"], "bb": ["grxt", "wrbk", "stzch", "kraxt", "hrwt"]}
    rows = [(k, " ".join(draw.choice(made[name], 12)), name) for k in range(200) for name in made]
    built = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.LanguageFilter.fit(language.sample_languages(built.filter("doc_id < 150"), "text", "lang", F.col("doc_id"), 50))
    got = language.identify(built.filter("doc_id >= 150"), model)
    assert got.filter("lang_pred = lang and score > 0.9").count() == got.count() == 100
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert [odd[k] for k in (0, 1, 2, 9, 10)] == ["und"] * 5
    assert language.identify(docs, language.LanguageFilter.fit({})).filter("lang_pred != 'und'").count() == 0
    assert language.identify(none, model).count() == 0


def test_fingerprints(docs, texts):
    found = fingerprints.fingerprints(pa.array(texts))
    assert (found[7] == found[8]).all()
    assert fingerprints.likeness(found, found).tolist() == [1.0] * len(texts)
    halves = [x[: len(x) // 2] + y[len(y) // 2 :] for x, y in zip(texts[12:72], texts[60:72] * 5, strict=True)]
    likeness = fingerprints.likeness(found[12:72], fingerprints.fingerprints(pa.array(halves)))
    other = fingerprints.likeness(found[12:52], found[72:112])
    assert np.median(likeness) > 2 * np.median(other)
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints.add_fingerprints(docs).collect()}
    assert prints[0] == prints[1]
    for text in (b"", b"abc", b"aaaaaaaaaaaaaaaaaaaaa", b"abcdabcdabcd"):
        ends = fingerprints.phrase_ends(text)
        assert ends == sorted(set(ends))
        assert (ends or [0])[-1] == len(text)


def test_pages_without_marked_containers_keep_their_text():
    """Made-up pages: paragraphs alone, and the same with a menu."""
    draw = np.random.default_rng(5)
    body = [[f"{words(draw, int(n))}." for n in draw.integers(5, 50, draw.integers(1, 8))] for _ in range(120)]
    menu = "<ul class='menu'><li><a href='x'>Home</a></li><li><a href='y'>News</a></li></ul>"
    plain = ["<html><body>" + "".join(f"<p>{x}</p>" for x in page) + "</body></html>" for page in body]
    model = maintext.Labeller.train([blocks(x) for x in plain])
    for page, want in zip(plain, body, strict=True):
        for html in (page, page.replace("<body>", f"<body>{menu}")):
            found = blocks(html)
            kept = model.scores(maintext.features([found]), np.array([len(found)])) > 0.5
            assert [b.text for b, k in zip(found, kept, strict=True) if k] == want
