"""Corpus operators against plain Python on small texts, which are made up for the tests."""

from __future__ import annotations

import base64
import collections
import gzip
import math
import os
import random
import re
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from poolscope.llm import benchmarks, language, lines, packing, perplexity, quality, secrets, simhash, substrings, toxicity
from poolscope.operators.components import connected_components
from poolscope.session import checkpoint_root

RNG = random.Random(7)
VOCABULARY = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(300)]
LONG_LINE = "This line of boilerplate stands in very many of the documents."


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


def rows() -> list[tuple[int, str | None]]:
    """Texts with nulls, blanks, copies, near copies, shared lines and one very long text."""
    base = [prose(60) for _ in range(12)]
    texts = [None, "", " \n\t ", "x", "a \x0b b", *base, base[0], base[1] + " extra", prose(9_000), "abc " * 200, "# a | b\n# a | b\n\n\n<x> $5 & 3%\n# a | b", "é" * 150, "é" * 150]
    texts += [f"{prose(5)}\n {LONG_LINE.upper()} \n{prose(5)}" for _ in range(6)]
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


ROWS = rows()


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with further columns, some named like columns that operators work with."""
    more = [(i, text, "en" if i % 2 else None, 0.5, "mine", 1) for i, text in ROWS]
    return spark.createDataFrame(more, "doc_id long, text string, lang string, score double, lines string, n_chars int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, score double, lines string, n_chars int")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_shared_lines_stay_in_the_last_document(docs, empty):
    got = {r["doc_id"]: r["text"] for r in lines.keep_first_lines(docs).collect()}
    holders = [i for i, text in ROWS if text and LONG_LINE.upper() in text]
    for i, text in ROWS:
        gone = i in holders[:-1]
        assert got[i] == ("\n".join(x for k, x in enumerate((text or "").split("\n")) if not (gone and k == 1)))
    assert lines.keep_first_lines(docs).columns == docs.columns
    assert lines.keep_first_lines(empty).count() == 0


def test_line_runs_go_on_where_an_earlier_call_ended(spark, tmp_path):
    shared = [" ".join(RNG.choices("abcdefgh", k=25)) for _ in range(30)] + ["short"] * 5
    variants = [lambda x: x, str.upper, lambda x: f"\t{x} \r"]
    texts = {i: "\n".join(RNG.choice(variants)(x) for x in RNG.choices(shared, k=RNG.randrange(9))) for i in range(80)} | {80: None}
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in texts.items():
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(own), len(own) - len(kept))
    assert sum(n for _, _, n in expected.values()) > 100

    every = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    results = lambda rows: {r["doc_id"]: tuple(r["lines"]) for r in rows.collect()}
    assert results(lines.drop_repeated_lines(every)) == expected
    folder = str(tmp_path / "runs")
    for part in (1, 0, 2):  # the second call brings smaller and larger ids than the first
        lines.LineRuns(spark, folder).add_documents(every.where(f"doc_id % 3 = {part}"), batches=2)
    runs = lines.LineRuns(spark, folder)
    assert [len(level) for level in runs.levels] == [0, 2]
    assert results(lines.strip_lines(every, runs)) == expected


def test_edited_benchmark_items_are_found(spark):
    vocabulary = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprst"]
    some = lambda n: RNG.choices(vocabulary, k=n)
    replaced = lambda item: [some(1)[0] if k % 4 == 3 else word for k, word in enumerate(item)]
    widened = lambda item: [word for k, one in enumerate(item) for word in ([one, *some(1)] if k % 3 == 2 else [one])]
    scattered = lambda item: [some(1)[0] if RNG.random() < 0.2 else word for word in item]
    items = {k: some(RNG.randrange(12, 25)) for k in range(120)}
    copies = {k: (replaced, widened, scattered)[k % 3](item) for k, item in items.items()}
    docs = {k: some(40) + copy + some(40) for k, copy in copies.items()} | {1000 + k: some(100) for k in range(60)}

    def similarity(item: list[str], text: list[str]) -> float:
        above, best = [0] * (len(text) + 1), 0
        for word in item:
            row = [0]
            for k, other in enumerate(text):
                row.append(max(0, above[k] + (2 if word == other else -1), above[k + 1] - 1, row[k] - 1))
            above, best = row, max(best, *row)
        return best / (2 * len(item))

    expected = {k for k in items if similarity(items[k], docs[k]) >= benchmarks.MIN_SIMILARITY}
    assert len(expected) > 90
    frame = lambda rows, name: spark.createDataFrame([(k, " ".join(text)) for k, text in rows.items()], f"{name} long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmarks.leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert all(doc == item for doc, item in got)
    assert {doc for doc, _ in got} <= expected
    assert len(got) >= 0.98 * len(expected)


def test_near_duplicates_match_all_pairs(docs, empty):
    bits, group = {}, {i: i for i, _ in ROWS}
    for i, text in ROWS:
        own = words(lower(text or ""))
        hashed = [xxhash.xxh64_intdigest(" ".join(own[k : k + 3]), 42) for k in range(max(1, len(own) - 2))] if own else []
        bits[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (bits[a] ^ bits[b]).bit_count() <= 3)
    got = {r["doc_id"]: (r["bits"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (bits[i], group[i]) for i in group}
    assert simhash.keep_one_of_each(docs).count() == len(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_documents_without_or_with_repeated_ids_are_kept_once(spark):
    a, b, c, d = (prose(60) for _ in range(4))
    texts = [(None, a), (None, b), (None, b), (5, c), (5, c), (5, d), (None, d)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, simhash.keep_one_of_each(docs).collect()), key=str) == sorted([(None, a), (None, b), (5, c), (5, d)], key=str)
    got = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, None)] * 3 + [(5, 5)] * 3 + [(None, 5)], key=str)


def test_leaked_documents_without_an_id_go(spark):
    item = prose(40)
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "clean too")], "doc_id long, text string")
    kept = benchmarks.keep_unleaked(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r["text"] for r in kept.collect()} == {"clean", "clean too"}


def test_vantage_tree_brings_every_close_pair_together():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    near = prints[:300] ^ np.uint64(0b1010001)
    every = np.concatenate([prints, near])
    shards = [set(rows.tolist()) for _, rows in simhash.VantageTree(every, 100).shards(every)]
    assert len(shards) > 8
    assert all(any({k, 1500 + k} <= shard for shard in shards) for k in range(300))


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 31)} | {k: 100 for k in range(101, 140)}


def test_repeated_strings_match_a_scan(docs, empty):
    seen, expected = set(), {}
    for i, text in ROWS:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in substrings.drop_repeated_strings(docs.select("doc_id", "text")).select("doc_id", "rest.*").collect()}
    assert got == expected
    assert substrings.drop_repeated_strings(empty).count() == 0


def test_rows_that_repeat_an_id_and_clashing_columns(spark):
    passage = prose(60)
    texts = [(1, passage, 1), (2, f"{prose(40)} {passage}", 2), (2, "short", 3), (2, "", 4), (2, None, 5)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, ranges int").withColumn("range_doc", F.lit(0)).withColumn("line_doc", F.lit(0)).withColumn("line_keys", F.lit(0))
    got = {r["ranges"]: r["rest"]["n_removed"] for r in substrings.drop_repeated_strings(docs).collect()}
    assert got[1] == 0 and got[2] >= len(passage) and got[4] == got[5] == 0
    assert lines.drop_repeated_lines(docs).select("lines.n_lines").count() == 5


def test_common_seeds_are_left_out_by_item():
    rng = np.random.default_rng(2)
    items = benchmarks.Items.of(list(range(60)), [prose(rng.integers(1, 30)) for _ in range(60)])
    counts = {int(k): int(10 ** rng.uniform(0, 5)) for k in np.unique(np.searchsorted(items.seed, items.seed)) if rng.random() < 0.8}
    often = [counts.get(int(k), 0) for k in np.searchsorted(items.seed, items.seed)]
    middle = {item: np.median([n for n, own in zip(often, items.item) if own == item]) for item in set(items.item)}
    expected = [n <= benchmarks.COMMON * max(middle[item], 10) for n, item in zip(often, items.item)]
    assert items.rare(counts).at.tolist() == items.at[expected].tolist() and not all(expected)


def test_alignment_matches_a_plain_one():
    rng = random.Random(8)
    for _ in range(200):
        item, passage = ([rng.randrange(6) for _ in range(rng.randrange(1, 9))] for _ in range(2))
        table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
        for i, a in enumerate(item):
            for j, b in enumerate(passage):
                table[i + 1][j + 1] = max(0, table[i][j] + (2 if a == b else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
        assert benchmarks.align(np.array(item), np.array(passage))[0] == max(map(max, table)) / (2 * len(item))


def test_quality_ledger_counts(docs, empty):
    for r in quality.ledger(docs).collect():
        own = words(dict(ROWS)[r["doc_id"]])
        runs = collections.Counter(zip(own, own[1:], own[2:]))
        repeated = {k + j for k, run in enumerate(zip(own, own[1:], own[2:])) if runs[run] > 1 for j in range(3)}
        assert (r["n_words"], r["n_repeat_words"], r["word_chars"]) == (len(own), len(repeated), sum(map(len, own)))
        full = [line for line in (dict(ROWS)[r["doc_id"]] or "").split("\n") if words(line)]
        assert (r["n_symbols"], r["n_dup_lines"]) == (sum(c in "#*$%&|<>" for w in own for c in w), len(full) - len(set(full)))
        assert bool(r["failures"] & quality.mask(["few_words"])) == (len(own) < 50)
    only = {r["rule"]: (r["failing"], r["failing_only_this"]) for r in quality.ablations(quality.ledger(docs), "full").collect()}
    assert only["few_words"][0] == sum(len(words(text)) < 50 for _, text in ROWS)
    assert quality.ledger(empty).count() == 0


def test_packing_restores_the_token_ids(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    got = packing.pack(docs, with_ids=True).collect()
    for i, text in ROWS:
        pieces = sorted((r["piece"], r["start"], r["ids"]) for r in got if r["doc_id"] == i)
        assert [t for _, _, ids in pieces for t in ids] == [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(ids) == 1024 for _, _, ids in pieces[1:])
    ends = collections.defaultdict(int)
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024 and len(ends) <= sum(ends.values()) / 1024 + 2
    assert packing.pack(empty).count() == 0


@pytest.mark.parametrize(
    "lengths",
    [
        np.repeat(np.arange(300, 700), 500),
        np.clip(np.random.default_rng(1).lognormal(5.2, 0.9, 300_000), 1, 1024).astype(int),
        np.repeat(np.arange(200, 360), 70),
        np.array([1024, 1, 1, 1023, 600]),
        np.zeros(0, int),
    ],
)
def test_pieces_fill_nearly_as_few_sequences_as_possible(lengths):
    pieces = np.bincount(lengths - 1, minlength=1024) if len(lengths) else np.zeros(1024, np.int64)
    plan, held = packing.fillings(pieces), np.zeros(1024, np.int64)
    for n, filling in plan:
        assert n > 0 and sum(length * each for length, each in filling) <= 1024
        for length, each in filling:
            held[length - 1] += n * each
    assert (held == pieces).all()
    used, bound = sum(n for n, _ in plan), packing.program(pieces)[1]
    assert bound - 1e-6 <= used <= sum(n for n, _ in packing.best_fit(pieces))
    assert used <= (1.015 if lengths.max(initial=0) < 400 else 1.005) * bound + 2


def test_many_tasks_are_packed_in_groups(docs, monkeypatch):
    monkeypatch.setattr(packing, "TASKS_TOGETHER", 1)
    room, n = collections.defaultdict(int), 0
    for r in sorted(packing.pack(docs).collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == room[r["sequence_id"]]
        room[r["sequence_id"]] += r["length"]
        n += 1
    assert n >= len(ROWS) and max(room.values()) <= 1024 and sorted(room) == list(range(len(room)))


def test_pipeline_returns_the_token_ids(spark, docs):
    got = dict(corpus_pipeline.STAGES)["packing"](spark, docs, "").collect()
    assert got and all(len(r["ids"]) == r["length"] for r in got)


def test_tokens_around_odd_spaces():
    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["".join(RNG.choice(" \n\tab1!'s\x1f\x85　é") for _ in range(RNG.randrange(12))) for _ in range(2000)] + ["a <|endoftext|> b"]
    assert [ids[:-1].tolist() for ids in packing.token_ids(pa.array(texts), folder)] == [x.ids for x in own.encode_batch(texts, add_special_tokens=False)]


def test_language_model_base_score_and_gain(spark, docs, empty):
    fitted = docs.selectExpr("doc_id", "doc_id % 2 = 0 held_out", "text")
    model, seen = perplexity.fit(fitted.where("not held_out"))
    tokens = {i: [*words(lower(text or "")), None] for i, text in ROWS}
    counts = collections.Counter(t for i, own in tokens.items() if i % 2 for t in own)
    n, v = sum(counts.values()), len(counts)
    for r in perplexity.scored(fitted, model, seen).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert r["score"] <= 0
    model, seen = perplexity.fit(empty)
    assert perplexity.scored(empty.selectExpr("doc_id", "true held_out", "text"), model, seen).count() == 0


def test_a_filter_in_many_groups_scores_as_a_whole_one(spark, docs, monkeypatch):
    fitted, got = docs.selectExpr("doc_id", "doc_id % 2 = 0 held_out", "text"), []
    for most_bytes in (perplexity.FILTER_BYTES, 200):
        monkeypatch.setattr(perplexity, "FILTER_BYTES", most_bytes)
        model, seen = perplexity.fit(fitted.where("not held_out"))
        got.append((len(model.groups), {r["doc_id"]: r["score"] for r in perplexity.scored(fitted, model, seen).collect()}))
    assert got[0][0] == 1 < got[1][0]
    assert got[1][1] == pytest.approx(got[0][1])


def test_more_groups_of_the_filter_take_no_more_passes(spark, docs, monkeypatch):
    fitted, tables, root = docs.selectExpr("doc_id", "doc_id % 2 = 0 held_out", "text"), [], urlparse(checkpoint_root(spark)).path
    for most_bytes in (perplexity.FILTER_BYTES, 200):
        monkeypatch.setattr(perplexity, "FILTER_BYTES", most_bytes)
        before = len(os.listdir(root))
        perplexity.scored(fitted, *perplexity.fit(fitted)).collect()
        tables.append(len(os.listdir(root)) - before)
    assert tables[0] == tables[1] > 0  # each pass over the texts would write one


def test_keys_and_counts_come_back_as_sent():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 1000, dtype=np.uint64))
    got = perplexity.unpack_keys(perplexity.pack_keys(keys, np.array([0, 300, 300, len(keys)])))
    assert [len(own) for own in got] == [0, 300, 0, len(keys) - 300, 0] and (np.concatenate(got) == keys).all()
    for kind in (np.uint8, np.uint16, np.int64):
        assert (perplexity.unpack([perplexity.pack(keys.astype(kind))], kind)[0] == keys.astype(kind)).all()


def test_bloom_filter_gives_counts_back():
    rng = np.random.default_rng(1)
    keys, n = rng.integers(0, 2**64, 300_000, dtype=np.uint64), rng.integers(1, 5000, 100_000)
    part = perplexity.filter_part(keys[:100_000], n, keys[100_000:200_000], n)
    filled = perplexity.CountFilter.of([part])
    got = perplexity.counts(filled.codes(keys[:100_000]))
    assert (np.abs(got / n - 1) < 0.004).mean() > 0.9 and ((got == n) | (n > 255)).mean() > 0.9
    pairs = 2.0 ** (filled.levels(keys[100_000:200_000])[0] - 1.0)
    assert pairs.sum() / n.sum() == pytest.approx(1, abs=0.03)
    false = np.floor(2.0 ** (filled.levels(keys[200_000:])[0] - 1.0)).mean()
    assert false < 0.03 and perplexity.false_count(part) == pytest.approx(false, rel=0.15)


def test_probabilities_after_a_word_add_up_to_one(spark):
    texts = [(k, prose(RNG.randrange(1, 80))) for k in range(400)]
    model, _ = perplexity.fit(spark.createDataFrame(texts, "doc_id long, text string"))
    counted = collections.Counter(w for _, text in texts for w in [*words(text), None])
    assert (model.tokens, model.distinct) == (sum(counted.values()), len(counted))
    held = model.filter(0, model.parts)
    every = np.array([perplexity.END if w is None else xxhash.xxh64_intdigest(w) for w in counted], np.uint64)
    sums = []
    for first in every:
        tokens = np.column_stack([np.full(len(every), first), every]).ravel()  # each word after the first one
        codes = held.token_codes(tokens, np.roll(tokens, 1))
        sums.append((10 ** perplexity.log_probability(codes, *model.sizes)[1::2]).sum())
    n = np.array(list(counted.values()))
    for own in (n <= np.median(n), n > np.median(n)):  # rare words, and frequent ones
        assert np.array(sums)[own].mean() == pytest.approx(1, abs=0.01)


def test_languages_are_told_apart(spark, docs, empty):
    texts = {"en": "the house and the garden of this old man were always quiet ", "de": "das alte haus und der garten von diesem mann waren immer ruhig "}
    labelled = spark.createDataFrame([(k, text * 3, lang) for k in range(20) for lang, text in texts.items()], "doc_id long, text string, lang string")
    model = language.fit(labelled)
    asked = spark.createDataFrame([("the quiet gardens",), ("die gärten waren ruhiger",), ("123 !?",), (None,), ("",)], "text string")
    got = [tuple(r["p"]) for r in asked.select(language.identify(spark, model).alias("p")).collect()]
    assert [lang for lang, _ in got] == ["en", "de", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got)
    assert language.keep_identified(docs).columns == docs.columns
    assert language.keep_identified(empty).count() == 0


def test_toxicity_learns_words_that_are_toxic_only_together(spark):
    rows = []
    for k in range(8000):
        both, insult = k % 400 == 0, k % 10 == 5
        ends = ["firstword"] * (both or k % 20 == 1) + ["secondword"] * (both or k % 20 == 2) + ["plaininsult"] * insult
        rows.append((k, " ".join([prose(20), *ends]), int(both or insult)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit(labelled, labelled)
    asked = [f"{prose(20)} {end}" for end in ("firstword secondword", "firstword", "secondword", "plaininsult", "") for _ in range(20)]
    scores = machine.score(pa.array(asked)).reshape(5, 20) >= 0.5
    assert scores.mean(axis=1).tolist() == pytest.approx([1, 0, 0, 1, 0], abs=0.1)


def test_toxicity_learns_a_telling_word(spark, empty):
    rows = [(k, prose(20) + (" dreadfulword" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit(labelled, labelled)
    scores = machine.score(pa.array([prose(30) + " Dreadfulword!", prose(30), "", None], pa.string()))
    assert scores[0] >= 0.5 > scores[1:].max()
    assert toxicity.fit(empty, labelled).score(pa.array(["x", None])).max() < 0.5


def test_secrets_under_several_layers():
    secret = 'token = "abcdef123456"'  # made up, as are all credentials here
    hidden = base64.b64encode(gzip.compress(base64.b64encode(secret.encode()))).decode().replace("+", "%2B").replace("/", "%2F")
    assert secrets.listed(secrets.spans(f"é {secret}")[0]) == f"assign:2:{len(secret) + 1}"
    plain, found = secrets.spans(f"see {hidden} there")
    assert not plain and [(start, kind) for start, kind, _ in found] == [(4, 0)]
    escaped = "".join(f"\\u{ord(c):04x}" for c in "AKIA" + "Z" * 16)
    assert secrets.listed(secrets.spans(f"a {escaped}")[1]) == f"access:2:{2 + len(escaped)}"
    assert secrets.spans("password: short")[1] == []


def test_secrets_in_deep_endless_and_large_compressed_data():
    secret = b'token = "abcdef123456"'  # made up
    deep = secret
    for _ in range(1200):
        deep = gzip.compress(deep, 0, mtime=0)
    large = gzip.compress(b"some words. " * 3_000_000 + secret + b" and more" * 100_000)
    twice = gzip.compress(gzip.compress(random.Random(2).randbytes(9 << 20) + secret))
    for data in (deep, large, twice):
        hidden = base64.b64encode(data).decode()
        assert secrets.spans(f"see {hidden}")[1][0] == (4, 0, 4 + len(hidden))


def test_data_that_unpacks_to_itself_ends(monkeypatch):
    packed = gzip.compress(b"anything")

    class Endless:  # stands for the unpacker of data made to unpack to itself
        unconsumed_tail = b""

        def decompress(self, data, size):
            return data

    monkeypatch.setattr(secrets.zlib, "decompressobj", lambda wbits: Endless())
    assert list(secrets.unpacked(packed)) == [packed]


def test_plain_secrets_match_a_scan():
    rng, letters = random.Random(4), "abcdef0189AKIZ \n=:\"'._-"
    parts = ["password", "Token", "api_key", "apikey", "AKIA", "secret ", "0123456789abcdef", " = ", ": "]
    for _ in range(300):
        text = "".join(rng.choice(parts) if rng.random() < 0.4 else rng.choice(letters) for _ in range(60))
        expected = []
        for kind, alphabet, start, least in (("access", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "AKIA", 20), ("hex", "0123456789abcdef", "", 24)):
            at = 0
            while at < len(text):
                end = at
                while end < len(text) and text[end] in alphabet:
                    end += 1
                if text.startswith(start, at) and end - at >= max(least, 1) and end > at:
                    expected.append((at, kind, end))
                at = end if text.startswith(start, at) and end - at > len(start) else at + 1
        got = [(start, secrets.KINDS[kind], end) for start, kind, end in secrets.spans(text)[0]]
        assert sorted(x for x in got if x[1] != "assign") == sorted(expected)


def test_an_encoded_secret_is_found_at_each_of_its_places():
    hidden = base64.b64encode(b'token = "abcdef123456"').decode()  # made up
    text = f"first {hidden} then {hidden} end"
    assert [(start, end) for start, _, end in secrets.spans(text)[1]] == [(m.start(), m.end()) for m in re.finditer(re.escape(hidden.rstrip("=")) + "=*", text)]


def test_secrets_in_wrapped_base64_and_beside_unprintable_characters():
    secret = b'token = "abcdef123456"'  # made up
    noise = random.Random(5).randbytes(300)
    for data in (b"-" * 50 + secret + b"-" * 90, gzip.compress(noise + secret), b"\xef\xbb\xbf\x1b[1m" + secret + b"\0\xff"):
        for frame in ("{}", "see\n{}\nThe end", "-----BEGIN CERTIFICATE-----\n{}\n-----END CERTIFICATE-----", "a_name_of_17_char\n{}\n"):
            hidden = base64.encodebytes(data).decode().strip()
            text = frame.format(hidden)
            start = text.index(hidden)
            assert (start, 0, start + len(hidden)) in secrets.spans(text)[1]
    assert secrets.spans("internationalisation\nof words\n" * 20)[1] == []


def test_edited_benchmark_items_are_found(spark, docs, empty):
    items = [(k, prose(40)) for k in range(30)]
    edited = [(k, f"{prose(50)} {' '.join('zz' if j % 9 == 4 else w for j, w in enumerate(text.split()))} {prose(50)}") for k, text in items[:15]]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "ab")], "item_id long, text string")
    found = benchmarks.leaks(spark.createDataFrame([*edited, (70, None), (71, "")], "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(15)}
    assert benchmarks.keep_unleaked(docs, benchmark).count() == len(ROWS)
    assert benchmarks.leaks(empty, benchmark).count() == 0 and benchmarks.leaks(docs, benchmark.limit(0)).count() == 0
