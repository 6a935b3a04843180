"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import json
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.llm import token_files
from scorewell.llm.fingerprints import fingerprint, fingerprint_column, likeness
from scorewell.llm.language_id import _keys, fit_language_models, identify_languages, ngrams
from scorewell.llm.line_runs import drop_repeated_lines, repeated_lines
from scorewell.llm.near_copies import keep_first_copies, near_copy_groups, near_fingerprints, simhash
from scorewell.llm.packing import best_cuts, pack_documents
from scorewell.llm.quality_net import QualityNetwork, _bytes, fit_quality_network, quality_score
from scorewell.llm.quality_rules import keep_good, quality_verdicts
from scorewell.llm.source_mix import draw_mix, mix_sources, source_targets
from scorewell.llm.token_files import FrequencyTable, decode_segment, encode_block, read_token_files, write_token_files
from scorewell.llm.tokens import TokenEncoder, read_tokenizer
from scorewell.llm.tool_calls import link_tool_calls
from scorewell.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, _id string, rank int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, source="s"):
    """One row per text, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    shared = " ".join(f"word{i}" for i in range(80))
    return documents(spark, [None, "", " \n ", "One. Two!", shared, shared, shared + " more", "a " * 9000, "Don't É Σ 12 <|x|> ok\x1cno"])


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


@pytest.fixture(scope="module")
def whole_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()


def test_word_cache_gives_the_ids_of_whole_texts(odd, whole_ids):
    encoder = TokenEncoder(read_tokenizer())
    for text in [r.text for r in odd.collect()] + ["It's I'LL!! $5.20 ΑΣ é é", "日本語。ok", "x<|endoftext|>y"]:
        assert encoder.encode(text) == whole_ids(text)


def test_lower_casing_whole_texts_changes_no_ids(whole_ids):
    encoder = TokenEncoder(read_tokenizer())
    for text in ["Oak OAK oak", "ÉCOLE École\tİstanbul ẞ Ǆ ΟΔΟ", "ΟΔΟΣ ΟΔΟΣ. École", "E\u0301cole OAK"]:
        assert encoder.encode(text) == whole_ids(text)
    assert list(encoder._lowered).count("oak") == 1 and not {"Oak", "OAK"} & set(encoder._lowered)


def test_best_cuts_cost_no_more_than_any_other():
    draw = random.Random(5)
    for _ in range(60):
        ends = sorted(draw.sample(range(1, 30), 8))
        ends = [e for i, e in enumerate(ends) if e - ([0] + ends)[i] <= 12] or [4]
        penalties = [draw.choice([0, 2, 5]) for _ in ends]
        if any(b - a > 12 for a, b in zip([0, *ends], ends)):
            continue

        def cost(cuts):
            lengths = np.diff([0, *cuts])
            return sum(12 - lengths) + sum(penalties[ends.index(c)] for c in cuts) if max(lengths) <= 12 else 10**9

        least = min(cost([*c, ends[-1]]) for n in range(len(ends)) for c in combinations(ends[:-1], n))
        assert cost(best_cuts(ends, penalties, 12)) == least


def test_packed_pieces_hold_every_token_once(odd, empty, whole_ids):
    pieces = pack_documents(odd, max_tokens=64).toPandas()
    for row in odd.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        assert b"".join(own.ids) == whole_ids(row.text)
        assert list(own.start) == [0, *own.length.cumsum()[:-1]]
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(part.offset) == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 64
    assert pack_documents(empty).count() == 0


def test_token_blocks_decode_from_every_checkpoint():
    ids = (np.random.default_rng(1).zipf(1.4, 600_001) % 5000).astype(np.uint32)
    found, counts = np.unique(ids, return_counts=True)
    table = FrequencyTable(found, FrequencyTable.scale(counts))
    block = encode_block(ids, table) | {"n_tokens": len(ids)}
    parts = [decode_segment(block, s, table) for s in reversed(range(len(block["checksums"])))]
    assert (np.concatenate(parts[::-1]) == ids).all() and len(parts) > 1
    entropy = -np.sum(counts / len(ids) * np.log2(counts / len(ids)))
    assert len(block["words"]) * 8 / len(ids) < entropy * 1.02
    block["checksums"][0] ^= 1
    with pytest.raises(ValueError):
        decode_segment(block, 0, table)


def test_blocks_with_fewer_lanes_decode(monkeypatch):
    ids = np.arange(5000, dtype=np.uint32) % 70
    table = FrequencyTable(np.arange(70), FrequencyTable.scale(np.full(70, 5)))
    monkeypatch.setattr(token_files, "_LANES", 1024)
    monkeypatch.setattr(token_files, "_SEGMENT_STEPS", 256)
    block = encode_block(ids, table) | {"n_tokens": len(ids)}
    monkeypatch.undo()
    assert (decode_segment(block, 0, table) == ids).all()


def test_token_files_give_back_all_documents_in_order(spark, odd, empty, whole_ids):
    write_token_files(odd, folder := run_folder(spark, "token_test"))
    start = 0
    for row, source in zip(read_token_files(spark, folder).orderBy("doc_id").collect(), odd.orderBy("doc_id").collect(), strict=True):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(row.ids) // 4, whole_ids(source.text))
        start += row.n_tokens
    write_token_files(empty, folder := run_folder(spark, "token_test"))
    assert read_token_files(spark, folder).count() == 0


def test_tool_calls_follow_their_parents(spark):
    # Made-up calls; c3 and c4 wait for each other.
    calls = spark.createDataFrame([
        (1, "c1", None, "add", '{"b": 2, "a": 1}'), (1, "c2", "c1", "add", '{"a": "x"}'), (1, "c5", "c2", "add", '{"a": 1}'),
        (1, "c3", "c4", "add", '{"a": 1}'), (1, "c4", "c3", "add", '{"a": 1}'), (2, "c1", "gone", "other", "{}"),
        (2, "c6", None, "add", "{"), (None, "c7", None, "add", "{}")], "conv_id long, call_id string, parent_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "c1", "3"), (1, "c1", "4"), (2, "c9", "lost")], "conv_id long, call_id string, content string")
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).where("coalesce(error, '') != 'identifier is taken'").collect()}
    assert {k: (r.step, r.error) for k, r in found.items()} == {
        (1, "c1"): (0, None), (1, "c2"): (1, "arguments.a is no integer"), (1, "c5"): (2, None),
        (1, "c3"): (None, "waits for itself"), (1, "c4"): (None, "waits for itself"), (2, "c1"): (0, "unknown tool"),
        (2, "c6"): (0, "arguments are no JSON"), (2, "c9"): (None, "result without a call"), (None, "c7"): (None, "no identifier")}
    assert found[1, "c1"].message == '{"arguments":{"a":1,"b":2},"id":"c1","name":"add","result":"3"}'
    assert all(json.loads(r.message) for r in found.values())
    assert link_tool_calls(calls.where("false"), results.where("false"), schemas).count() == 0


def test_no_call_or_result_is_lost(spark):
    # Made-up calls: identifiers that are missing or used more than once.
    calls = spark.createDataFrame([(1, "a", None, "f", "{}"), (1, "a", None, "f", "{}"), (1, "a", None, "g", "{}"), (1, None, None, "f", "{}"),
                                   (None, "a", None, "f", None)], "conv_id long, call_id string, parent_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, None, None), (1, "b", "z")], "conv_id long, call_id string, content string")
    found = link_tool_calls(calls, results, {"f": {}, "g": {}}).collect()
    assert Counter((r.conv_id, r.call_id, r.error) for r in found) == {
        (1, "a", None): 1, (1, "a", "identifier is taken"): 3, (1, None, "no identifier"): 2, (None, "a", "no identifier"): 1,
        (1, "b", "result without a call"): 1}
    assert [r.message for r in found if r.valid] == ['{"arguments":{},"id":"a","name":"f","result":"x"}']
    assert sorted(json.loads(r.message)["result"] or "" for r in found) == ["", "", "", "", "", "x", "y", "z"]


def test_linked_calls_match_a_plain_lookup(spark):
    # Made-up calls in one long and many short lines of parents.
    draw = random.Random(4)
    rows = [(c, f"c{i}", f"c{draw.randrange(i)}" if i and draw.random() < 0.8 else None) for c in range(5) for i in range(30)]
    calls = spark.createDataFrame([(*r, "f", "{}") for r in rows], "conv_id long, call_id string, parent_id string, name string, arguments string")
    results = spark.createDataFrame([(c, i, f"{c} {i}") for c, i, _ in rows if draw.random() < 0.7], "conv_id long, call_id string, content string")
    parents, answers = {(c, i): up for c, i, up in rows}, {(r.conv_id, r.call_id): r.content for r in results.collect()}
    depth = lambda c, i: 0 if parents[c, i] is None else 1 + depth(c, parents[c, i])
    found = {(r.conv_id, r.call_id): (r.step, json.loads(r.message)["result"]) for r in link_tool_calls(calls, results, {"f": {}}).collect()}
    assert found == {k: (depth(*k), answers.get(k)) for k in parents}


def test_arguments_that_json_cannot_hold_are_reported(spark):
    # Made-up arguments: numbers out of range, half an emoji, and deep nesting.
    arguments = ['{"a": NaN}', '{"a": 1e999}', '{"a": "\\ud83d"}', '{"\\ud83d": 1}', "[" * 100_000, None]
    calls = spark.createDataFrame([(1, f"c{i}", None, "f", a) for i, a in enumerate(arguments)],
                                  "conv_id long, call_id string, parent_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    schemas = {"f": {"type": "object", "properties": {"a": {}}, "additionalProperties": False}}
    found = {r.call_id: r for r in link_tool_calls(calls, results, schemas).collect()}
    no_json = "arguments are no JSON"
    assert [found[f"c{i}"].error for i in range(6)] == [no_json, no_json, None, "arguments.\\ud83d is not allowed", no_json, no_json]
    strict = lambda r: json.loads(r.message, parse_constant=lambda x: pytest.fail(x))
    assert strict(found["c2"])["arguments"] == {"a": "\ud83d"}
    assert all(strict(r)["name"] == "f" for r in found.values())


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    draw = random.Random(2)
    parts = {"aa": ["the", "ing", "wh", "ou", "sh"], "bb": ["sch", "ung", "ein", "ü", "ver"], "cc": ["ción", "ado", "ez", "ñ", "que"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(draw.randint(3, 40)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(draw.choices(sorted(parts), k=300))]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None), (902, "", "bb")], "doc_id long, text string, lang string")
    models = fit_language_models(docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in identify_languages(docs, models, known=docs.where("doc_id < 200")).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[200:]]) > 0.98
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    letters = np.append(models.levels[0][0], np.uint64(7))
    context = np.full(len(letters), models.levels[3][2][0])
    assert np.allclose(np.exp(models.log_probabilities(np.column_stack((context, letters)))).sum(axis=0), 1, atol=1e-3)
    assert {r.lang_pred for r in identify_languages(docs, fit_language_models(empty)).collect()} == {"und"}


def test_rare_letter_sequences_count_in_a_large_corpus(spark):
    common = "the same words again " * 4000
    docs = spark.createDataFrame([(i, common, "en") for i in range(60)] + [(60, "qyzx", "en")], "doc_id long, text string, lang string")
    known, _, contexts, _ = fit_language_models(docs).levels[-1]  # of five million n-grams
    grams = ngrams("qyzx")
    assert np.isin(_keys(np.searchsorted(contexts, grams[:, 0]), grams[:, 1]), known).all()


def test_letters_beyond_sixteen_bits_have_a_language(spark):
    adlam, bold, han = ("".join(chr(first + i) for i in range(20)) for first in (0x1E922, 0x1D400, 0x20000))
    rows = [(0, adlam, "ff"), (1, "plain words of another language", "en"), (2, han, "zh"), (3, adlam[3:12].upper(), None),
            (4, han[5:15], None), (5, bold, None), (6, "\U0001F600 12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, fit_language_models(docs)).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 4, 6)] == ["ff", "en", "zh", "ff", "zh", "und"]
    assert found[5].lang_pred != "und" and found[5].score > 0


def test_quality_counts_match_a_plain_count(spark, odd, empty):
    draw = random.Random(4)
    texts = ["\n".join(" ".join(draw.choices("a b c # d|e É".split(), k=draw.randint(0, 9))) for _ in range(6)) for _ in range(60)]
    docs = documents(spark, texts).unionAll(odd.withColumn("doc_id", odd.doc_id + 100))
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    for row in docs.collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = found[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_verdicts(empty).count() == 0


def test_rules_follow_their_source(spark):
    draw = random.Random(6)
    plain = lambda extra: " ".join(draw.choice("alpha beta gamma delta".split()) + str(draw.randint(0, 9**6)) + extra for _ in range(30))
    clean, marked = documents(spark, [plain("") for _ in range(250)] + [plain("###")], "plain"), documents(spark, [plain("#") for _ in range(250)], "code")
    assert keep_good(clean).count() == 250 and keep_good(clean).columns == clean.columns
    assert keep_good(marked).count() == 250


def test_fingerprints_recognise_edited_texts(spark, odd, empty):
    draw = random.Random(7)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    a = text(600)
    edited = a[:1500] + " inserted " + a[1500:]
    pairs = spark.createDataFrame([(a, edited), (a, text(600)), (a, a), ("", None)], "a string, b string")
    near = [r[0] for r in pairs.select(likeness(fingerprint_column(pairs["a"]), fingerprint_column(pairs["b"]))).collect()]
    assert near[0] > 0.9 and near[1] < 0.3 and near[2:] == [1, 1]
    assert odd.select(fingerprint_column(odd["text"])).collect()[4][0] == fingerprint(odd.collect()[5].text)
    assert empty.select(fingerprint_column(empty["text"])).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_near_fingerprints_lose_no_link(spark, max_bits):
    draw = random.Random(max_bits)
    prints = [draw.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for p in prints for _ in range(3)]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints)]
    links = near_fingerprints(spark.createDataFrame(signed, "fingerprint long"), max_bits).collect()
    assert all((a ^ b).bit_count() <= max_bits for a, b in ((r.a % 2**64, r.b % 2**64) for r in links))
    group = {p: p for p, in signed}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for r in links:
        group[top(r.a)] = top(r.b)
    assert all(top(a) == top(b) for (a,), (b,) in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= max_bits)


def test_near_copies_keep_one_document_of_each_group(odd, empty):
    found = {r.doc_id: r for r in near_copy_groups(odd, shingle_words=3).collect()}
    assert [found[i].component_id for i in (0, 1, 2, 4, 5)] == [0, 0, 0, 4, 4] and found[0].fingerprint == 0
    assert found[3].fingerprint == simhash("ONE. two!", 3)
    kept = {r.doc_id for r in keep_first_copies(odd, shingle_words=3).collect()}
    assert kept == {r.component_id for r in found.values()}
    assert near_copy_groups(empty).count() == 0


def test_near_copies_need_no_unique_ids(spark, empty):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (None, a), (None, b), (None, b), (None, c), (2, d), (2, d), (2, "own words of another text"), (3, a)]
    docs = spark.createDataFrame([(i, t, "en", "s", str(n), 1) for n, (i, t) in enumerate(rows)], SCHEMA)
    kept = keep_first_copies(docs, shingle_words=3)
    assert kept.columns == docs.columns and keep_first_copies(empty).count() == 0
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, a), (None, b), (None, c), (2, d), (2, "own words of another text")], key=str)


def repeated_by_hand(texts, min_words):
    placed = [[(i, x) for i, x in enumerate((text or "").split("\n")) if WORD.search(x)] for text in texts]
    runs = [[[tuple(x for _, x in own[i:i + n]) for n in (1, 2, 4, 8) if i + n <= len(own)] for i in range(len(own))] for own in placed]
    times = Counter(r for doc in runs for own in doc for r in own)
    recurs = lambda n, words: n > sum(map(len, placed)) ** ((1 - words / min_words) / 2)
    seen, out = set(), {}
    for doc, own_lines in enumerate(placed):
        stretches = []
        for i, own in enumerate(runs[doc]):
            longest = max((r for r in own if r in seen), default=(), key=len)
            seen.update(own)
            if longest and stretches and i < stretches[-1][1]:
                stretches[-1][1:] = max(stretches[-1][1], i + len(longest)), min(stretches[-1][2], times[longest])
            elif longest:
                stretches.append([i, i + len(longest), times[longest]])
        found = []
        for a, b, n in stretches:
            words = [len(x.split()) for _, x in own_lines[a:b]]
            if recurs(n, sum(words)):
                found += range(own_lines[a][0], own_lines[b - 1][0] + 1)
            else:
                found += [i for (i, x), w in zip(own_lines[a:b], words) if recurs(times[x,], w)]
        if found:
            out[doc] = found
    return out


@pytest.mark.parametrize("min_words", [1, 6])
def test_repeated_lines_match_a_search_of_all_runs(spark, min_words):
    draw = random.Random(8)
    texts = ["\n".join(draw.choice(["a b", "c", "d e f", "", "g h i j k", "l m n o p q", f"own{i}"]) for _ in range(draw.randint(0, 9))) for i in range(40)]
    texts += [None, "", texts[3], texts[3] + "\nend"]
    found = {r.doc_id: sorted(r.lines) for r in repeated_lines(documents(spark, texts), min_words=min_words).collect()}
    assert found == repeated_by_hand(texts, min_words)


def test_only_later_copies_of_lines_go(spark, empty):
    passage = "one two three four five six seven eight nine"
    docs = documents(spark, [f"start\n{passage}\nend", f"other\n{passage}", passage, None, ""])
    left = drop_repeated_lines(docs)
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"start\n{passage}\nend", 1: "other", 3: None, 4: ""}
    assert left.columns == docs.columns and drop_repeated_lines(empty).count() == 0
    assert drop_repeated_lines(docs.unionAll(docs.where("doc_id = 0"))).count() == 5


def test_blank_lines_and_few_words_shield_no_copies(spark):
    block = "one two\n\nthree four\n \nfive six\n\nseven eight"
    docs = documents(spark, [f"start\n{block}\nend", f"other\n\n{block}\n\nlast", "rare line\nx1", "x2\nrare line",
                             *(f"text{i}\nall rights are reserved" for i in range(40))])
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert left[0] == f"start\n{block}\nend" and left[1] == "other\n\n\nlast"
    assert left[3] == "x2\nrare line"
    assert left[4] == "text0\nall rights are reserved" and all(left[4 + i] == f"text{i}" for i in range(1, 40))


def test_mix_comes_near_its_targets(spark, empty):
    draw = random.Random(9)
    rows = [(i, "w " * draw.randint(0, 30), draw.choice(["a", "b", "c", "d", None])) for i in range(4000)] + [(5000, None, "a"), (5001, " x", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).toPandas()
    assert list(found.sort_values("doc_id")["size"]) == [len(WORD.findall(t or "")) for _, t, _ in rows]
    sources = found.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sources.target.sum() - found["size"].sum()) < 1e-6 * found["size"].sum()
    free = sources[sources.target < 3 * sources["size"]]
    weights = dict(zip(["a", "b", "c", "d", "tiny"], [1, 2, 3, 1, 2]))
    assert np.ptp([r.target / weights.get(s, 3) for s, r in free.iterrows()]) < 1e-6 * found["size"].sum()
    assert (abs(sources.taken - sources.target) <= 60).all() and (found.taken <= 3 * found["size"]).all()
    assert found.sort_values("doc_id").reset_index(drop=True).equals(mix_sources(docs).toPandas().sort_values("doc_id").reset_index(drop=True))
    assert draw_mix(docs).count() == found.copies.sum()
    assert mix_sources(empty).count() == 0 and source_targets(mix_sources(empty)).count() == 0


def test_network_gradients_match_finite_differences():
    network, texts, labels = QualityNetwork(), [_bytes("some text " * 300), _bytes("other")], np.array([1.0, 0.0])
    network.parameters = {k: v.astype(np.float64) for k, v in network.parameters.items()}

    def loss():
        p = [network.score(bytes(t[:-5]).decode()) for t in texts]
        return -(np.log(p[0]) + np.log(1 - p[1])) / 2

    gradients = network.gradients(texts, labels)
    for name, at in (("filters", (2, ord("t"), 3)), ("bias", (3,)), ("weights", (5,)), ("weights", (30,)), ("offset", (0,))):
        value = network.parameters[name]
        value[at] += 1e-5
        high = loss()
        value[at] -= 2e-5
        assert gradients[name][at] == pytest.approx((high - loss()) / 2e-5, abs=1e-5)
        value[at] += 1e-5


def test_network_tells_junk_on_held_out_texts(spark, odd):
    draw = random.Random(10)
    text = lambda junk: " ".join("".join(draw.choices("abcdefgh", k=5)) + junk * draw.randint(1, 3) for _ in range(draw.randint(20, 400)))
    docs = documents(spark, [text("#" if i % 3 == 0 else "") for i in range(240)])
    labels = docs.selectExpr("doc_id", "IF(doc_id % 3 = 0, 0, 1) AS quality")
    network = fit_quality_network(docs, labels.where("doc_id < 160"), steps=60)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_score(docs["text"], network)).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in range(160, 240)]) > 0.95
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(odd["text"], network)).collect())
    assert zlib.crc32(np.array([fit_quality_network(docs, labels.where("quality = 1")).score("x")]).tobytes())


def test_sources_fill_the_gap_a_long_document_leaves(spark):
    rows = [(i, "w " * 20, "short") for i in range(300)] + [(1000 + i, "w " * (1500 if i == 0 else 10), "long") for i in range(200)]
    for seed in range(4):
        found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), seed=seed).toPandas()
        sources = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
        assert (abs(sources.taken / sources.target - 1) < 0.02).all()


def test_one_document_in_two_sources_is_judged_and_drawn_for_each(spark):
    good = [(i, " ".join(f"w{(i * 7 + k) % 97}" for k in range(40)), "b") for i in range(400)]
    junk = "plain words with ### some ### signs ### among them and more words to read here"
    noisy = [(1000 + i, junk + f" x{i}", "a") for i in range(400)]
    both = [(5000, junk, "a"), (5000, junk, "b")]
    docs = spark.createDataFrame(good + noisy + both, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    assert [r.source for r in keep_good(docs).where("doc_id = 5000").collect()] == ["a"]
    assert draw_mix(docs).count() == mix_sources(docs).toPandas().copies.sum()


def test_a_text_that_repeats_itself_has_a_short_fingerprint():
    print_ = fingerprint("0 1 " * 250_000)
    assert len(print_) < 300 and print_ == fingerprint("0 1 " * 250_000)


def test_documents_may_have_a_column_named_like_the_label(spark, odd):
    labels = spark.createDataFrame([(2, 0), (3, 1)], "doc_id long, quality int")
    assert fit_quality_network(odd.withColumn("quality", F.lit(1)), labels, steps=1)


def plain_kneser_ney(text, letters, order=4, discount=0.75):
    """Log probability of a letter after others, straight from the definition, for texts of letters and single spaces."""
    def grams(t, n):
        padded = " " * (order - 1) + t
        return [padded[i - n + 1:i + 1] for i in range(order - 1, len(padded))]

    counts = {order: Counter(grams(text, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])

    def probability(gram):
        if not gram:
            return 1 / (letters + 1)
        same = {g: c for g, c in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not same:
            return probability(gram[1:])
        total = sum(same.values())
        return max(same.get(gram, 0) - discount, 0) / total + discount * len(same) / total * probability(gram[1:])

    return lambda t: -sum(np.log(probability(g)) for g in grams(t, order)) / len(t)


def test_cross_entropy_follows_the_definition(spark):
    texts = {"a": "the cat sat on the mat and the dog sat on the log", "b": "le chat est sur le tapis et le chien est sur le banc"}
    rows = [(i, t, lang) for i, (lang, t) in enumerate(texts.items())] + [(7, "the tapis sat xylo", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, fit_language_models(docs)).collect()
    models = {lang: plain_kneser_ney(t, len(set("".join(texts.values())))) for lang, t in texts.items()}
    for r in found:
        entropies = {lang: model(rows[min(r.doc_id, 2)][1]) for lang, model in models.items()}
        assert r.lang_pred == min(entropies, key=entropies.get)
        assert r.cross_entropy == pytest.approx(min(entropies.values()), rel=1e-5)
