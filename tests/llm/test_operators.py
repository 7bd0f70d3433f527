"""Each operator against a plain version of itself, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ehrspark.llm import (conversations, embeddings, language, mixing, packing, personal_data, quality,
                          repeats, simhash, token_store)
from ehrspark.llm.storage import new_path
from ehrspark.llm.tokens import Encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, taken string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows():
    """Made-up texts: random words, copies, shared passages, and null, empty, blank and very long ones."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(300)]
    passage = " ".join(pick.choices(words, k=45))
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(40)]
    texts += [texts[3], texts[3] + " end", f"{texts[5]}\n{passage} {texts[6]}", f"{passage}\t{texts[7]}", passage,
              None, "", " \n ", "same " * 60, " ".join(pick.choices(words, k=9000)), "Ünï, CODE. it's 3.5%"]
    made = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return made


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_that_occur_earlier_go(docs, empty):
    first, expected = {}, {}
    for doc_id, text, *_ in rows():
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i:i + 20]), (doc_id, i)) != (doc_id, i):
                gone |= set(range(i, i + 20))
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(docs).collect()} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_common_phrases_are_dealt_out_by_window(docs, monkeypatch):
    expected = sorted(map(tuple, repeats.remove_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "COMMON", 1)
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == expected


def test_masks_cover_every_pair_within_the_radius():
    for radius in (1, 2, 3):
        tables = simhash.masks(radius)
        for _ in range(500):
            apart = sum(1 << b for b in random.sample(range(64), radius))
            assert any(not mask & apart for mask in tables)


def test_near_duplicate_texts(docs, empty):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, 1))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    prints = {r[0]: plain(r[1]) for r in rows()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert simhash.keep_first(docs).columns == docs.columns
    assert simhash.keep_first(docs).count() == len(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_links_connect_a_chain_of_fingerprints(spark):
    chain = [0]
    for bit in range(0, 40, 2):
        chain.append(chain[-1] | 3 << bit)
    prints = spark.createDataFrame([(c,) for c in [*chain, 5 << 50]], "fingerprint long")
    from ehrspark.llm.components import connected
    assert {r.component for r in connected(simhash.links(prints)).collect()} == {0}


def test_quality_ledger(docs, empty):
    ledger = {r.doc_id: r for r in quality.evaluate(docs).collect()}
    for doc_id, text, *_ in rows():
        words, windows, covered = WORD.findall(text or ""), {}, set()
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i:i + 8]), []).append(i)
        for starts in windows.values():
            covered |= {i + k for i in starts for k in range(8) if len(starts) > 1}
        row = ledger[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert bool(row.failed & quality.mask("base")) == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    report = quality.ablation(quality.evaluate(docs), "base").first()
    assert report.few_words.fails == sum(r.n_words < 20 for r in ledger.values())
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.evaluate(empty).count() == 0 and quality.ablation(quality.evaluate(empty), "v1").first().symbols.fails == 0


def test_filters_judge_rows_with_missing_and_repeated_ids(spark):
    # Made-up texts: two good ones, the second of them three times, and a short one.
    one, two = (" ".join(f"{w}{i}" for i in range(30)) for w in ("cat", "house"))
    docs = spark.createDataFrame([(None, one), (1, two), (1, two), (None, two), (1, "short")], "doc_id long, text string")
    good = quality.keep_good(docs)
    assert sorted(r.text for r in good.collect()) == sorted([one, two, two, two])
    assert {(r.doc_id, r.text) for r in simhash.keep_first(good).collect()} == {(None, one), (1, two)}
    assert simhash.keep_first(good).count() == 2


def test_personal_data():
    # Made-up addresses and numbers for the test.
    text = "é me.x+1@mail.example.com, 10.0.0.255 and 10.0.0.256; +1 (605) 555-9305 4078918989542222 4111 1111 1111 1112"
    spans = personal_data.find_spans(text)
    assert [(s[0], s[4]) for s in spans] == [("email", "me.x+1@mail.example.com"), ("ip", "10.0.0.255"),
                                             ("phone_number", "+1 (605) 555-9305"), ("card_number", "4078918989542222")]
    assert all(text[s[1]:s[2]] == s[4] for s in spans)
    assert personal_data.redact(text, spans).startswith("é <EMAIL>, <IP> and 10.0.0.256; <PHONE_NUMBER> <CARD_NUMBER>")
    assert [s[0] for s in personal_data.find_spans("GB82 WEST 1234 5698 7654 32 GB83 WEST 1234 5698 7654 32")] == ["iban"]
    assert not personal_data.find_spans("219-09-9999") and personal_data.find_spans("SSN: 219-09-9999")
    assert not personal_data.find_spans("")


@pytest.mark.parametrize("text, card", [
    ("4111 1111 1111 1111 12/27", "4111 1111 1111 1111"),
    ("4111-1111-1111-1111 12/27", "4111-1111-1111-1111"),
    ("3782 822463 10005 12/27", "3782 822463 10005"),
    ("in 2024 4111 1111 1111 1111", "4111 1111 1111 1111"),
])
def test_grouped_cards_are_found_beside_other_digits(text, card):
    # Card numbers made up for tests; they belong to nobody.
    spans = personal_data.find_spans(text)
    assert [(s[0], s[4]) for s in spans] == [("card_number", card)]
    assert personal_data.redact(text, spans) == text.replace(card, "<CARD_NUMBER>")


def test_secrets_need_a_name_and_a_random_value():
    # Keys made up for the test.
    value = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    for text in (f'token = "{value}"', f"API_KEY: {value.upper()}", f"my password={value[:20]} x"):
        (span,) = personal_data.find_spans(text)
        assert span[0] == "secret" and span[4].lower() in value
        assert personal_data.redact(text, [span]).count("<SECRET>") == 1
    for text in (f"commit {value}", "token = aaaaaaaaaaaaaaaaaaaa1", "secret: internationalisations", "key: 12"):
        assert not personal_data.find_spans(text)


def test_personal_data_of_tables(spark, empty):
    # Addresses made up for the test.
    table = spark.createDataFrame([(1, "a@b.example.com", 3), (1, "a@b.example.com", 3), (None, None, None), (2, "", 0)],
                                  "doc_id long, text string, spans int")
    found = personal_data.find_personal_data(table).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 0)]
    redacted = personal_data.redact_personal_data(table)
    assert redacted.columns == table.columns
    assert sorted("-" if r.text is None else r.text for r in redacted.collect()) == ["", "-", "<EMAIL>", "<EMAIL>"]
    assert personal_data.find_personal_data(empty).count() == personal_data.redact_personal_data(empty).count() == 0


def joins_by_block(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"(\w+Join) \[queue#\w+, block#\w+\]", plan))


def test_slots_of_a_mix_are_not_broadcast(docs):
    assert joins_by_block(mixing.mix(docs, block=16)) == {"SortMergeJoin"}
    assert joins_by_block(mixing.mixed_texts(docs, block=16)) == {"SortMergeJoin"}


def test_mix_meets_its_targets(docs, empty):
    found = mixing.mix(docs, block=16).collect()
    assert len(found) == len(rows())
    for target in {(r.source_size, r.target) for r in found}:
        taken = sum(t["count"] for r in found if (r.source_size, r.target) == target for t in r.taken)
        assert abs(taken - target[1]) <= 1
    assert all(sum(t["count"] for t in r.taken) <= 2 * r["size"] for r in found)
    key = lambda r: (r.doc_id, str(r.taken))
    assert sorted(map(key, found)) == sorted(map(key, mixing.mix(docs.repartition(5), block=16).collect()))
    texts = mixing.mixed_texts(docs, block=16)
    assert texts.columns == docs.columns
    words = sum(len(WORD.findall(r.text)) for r in texts.collect())
    assert words == sum(t["count"] for r in found for t in r.taken)
    assert mixing.mix(empty).count() == 0


def test_permutations_meet_every_index_once(spark):
    n = 101
    places = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(7).cast("long")))
    assert sorted(r[0] for r in places.collect()) == list(range(n))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_whole_texts(name):
    encoder = Encoder(tokenizer_file(name))
    texts = [r[1] for r in rows()]
    ids, offsets = encoder.encode(pa.array(texts), 7)
    plain = [encoder._tokenizer.encode(t or "", add_special_tokens=False).ids + [7] for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == plain


def test_token_store_round_trip(spark, docs, empty):
    path, vocabulary = new_path(spark, "tokens"), tokenizer_file("word_bpe_49k.json")
    token_store.write_tokens(docs, path, vocabulary)
    found = token_store.read_tokens(spark, path).orderBy("start").collect()
    ids, offsets = Encoder(vocabulary).encode(pa.array([r[1] for r in rows()]), 2)
    assert [r.doc_id for r in found] == [r[0] for r in rows()]
    assert [r.start for r in found] == offsets[:-1].tolist() and b"".join(r.ids for r in found) == ids.tobytes()
    path = new_path(spark, "tokens")
    token_store.write_tokens(empty, path, vocabulary)
    assert token_store.read_tokens(spark, path).count() == 0


def test_packing_places_every_id_once(docs, empty):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, vocabulary).collect()
    ids, offsets = Encoder(vocabulary).encode(pa.array([r[1] for r in rows()]), 1)
    for doc_id, *_ in rows():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        assert b"".join(i for _, i in own) == ids[offsets[doc_id]:offsets[doc_id + 1]].tobytes()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert sorted(ends.values())[1:] == [packing.SEQUENCE] * (len(ends) - 1)
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_every_sequence_holds_the_sources_in_proportion(spark):
    # Made-up texts; the last source has less than a token for each sequence.
    pick = random.Random(8)
    made = [(i, " ".join(pick.choices(["cat", "dog", "house", "tree"], k=pick.randint(1, 900))), f"s{i % 20:02}")
            for i in range(200)] + [(200, "cat dog", "s99")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string").repartition(3)
    vocabulary, source = tokenizer_file("word_bpe_49k.json"), {i: s for i, _, s in made}

    def counts(**options):
        found = {}
        for p in packing.pack_documents(docs, vocabulary, **options).collect():
            held = found.setdefault(p.sequence_id, dict.fromkeys(source.values(), 0))
            held[source[p.doc_id]] += p.length
        return [found[s] for s in sorted(found)]

    packed = counts()
    total = {s: sum(held[s] for held in packed) for s in packed[0]}
    assert len(packed) > 20 and 0 < total["s99"] < len(packed)
    for held in packed:
        size = sum(held.values())
        assert all(abs(held[s] - size * total[s] / sum(total.values())) <= 6 for s in total)
    weighted = counts(weights={s: 3.0 if s == "s01" else 1.0 for s in total if s != "s99"} | {"s99": 0.001})
    assert all(abs(weighted[0][s] - 2048 * (3 if s == "s01" else 1) / 22) <= 6 for s in total if s != "s99")
    assert {s: sum(held[s] for held in weighted) for s in total} == total


def test_thousands_of_small_sources_are_cut_into_few_pieces(spark):
    # Made-up texts: half of all words come from one source, the others from 3000 with a few words each.
    made = [(i, "cat dog " * 5, f"s{i}") for i in range(3000)] + [(3000 + i, "house tree " * 500, "large") for i in range(30)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string").repartition(3)
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    small, large = Counter(), Counter()
    for p in pieces:
        (small if p.doc_id < 3000 else large)[p.sequence_id] += p.length
    assert sum(p.doc_id < 3000 for p in pieces) < 3000 + len(large)
    total = sum(small.values()), sum(large.values())
    last = max(large | small)
    for sequence in range(last):
        assert small[sequence] + large[sequence] == packing.SEQUENCE
        assert abs(large[sequence] / packing.SEQUENCE - total[1] / sum(total)) < 0.05


def test_languages(spark, empty):
    texts = {"en": "the cat and the dog went to the house", "fr": "le chat et le chien sont dans la maison"}
    labelled = spark.createDataFrame([(lang, text) for lang, text in texts.items()] + [(None, "x"), ("de", None)],
                                     "lang string, text string")
    profiles = language.learn(labelled)
    docs = spark.createDataFrame([(1, "The house and the cat"), (2, "dans la maison et le chat"), (3, None), (4, "12 !")],
                                 "doc_id long, text string")
    assert [r.lang_pred for r in language.predict(docs, profiles).orderBy("doc_id").collect()] == ["en", "fr", "und", "und"]
    assert language.learn(empty) == {}
    assert {r.lang_pred for r in language.predict(docs, {}).collect()} == {"und"}


def test_neighbours_of_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    near = base[:1] + rng.normal(size=(60, 16)) * 0.15
    vectors = np.concatenate([base, near, base[:5]]).astype(np.float32)
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, []), (905, [1.0])]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(made, "vec_id long, embedding array<float>")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in embeddings.near_duplicates(table, lists=4).collect()}
    expected = linked.sum(1) - 1
    assert sum(found[i].n_links for i in range(len(vectors))) >= 0.99 * expected.sum()
    assert all(found[i].n_links <= expected[i] for i in range(len(vectors)))
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    assert found[300 + 60].component_id == 0 and len(found) == len(made)


def test_vectors_of_every_length_are_compared(spark, empty):
    made = [(i, [1.0, float(i)]) for i in range(30)] + [(50, [1.0, 2.0, 3.0]), (51, [1.0, 2.0, 3.0]), (52, [1.0, 2.0, 3.01]),
                                                       (60, [1.0])]
    found = {r.vec_id: r for r in embeddings.near_duplicates(
        spark.createDataFrame(made, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(made) and found[60].n_links == 0
    assert [(found[i].n_links, found[i].component_id) for i in (50, 51, 52)] == [(2, 50)] * 3
    table = empty.selectExpr("doc_id as vec_id", "cast(null as array<double>) as embedding")
    assert embeddings.near_duplicates(table).count() == 0


def test_vectors_search_a_list_without_members(spark):
    centres = np.array([[1.0, 0.0], [np.cos(0.2), np.sin(0.2)]])
    index = embeddings.Index(centres, [np.zeros((1, 1))] * 2)
    table = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.01])],
                                  "node long, copies long, embedding array<double>")
    assert {r.near[0] for r in embeddings.placed(table, index).collect()} == {1}
    found = embeddings.links(table, index, 0.95).groupBy("node").agg(F.sum("links").alias("links"))
    assert {(r.node, r.links) for r in found.collect()} == {(0, 1), (1, 1)}


def test_only_whole_conversations_stay(spark):
    # Made-up chat turns for the test.
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", x) for c, text in {
        1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "b"}.items() for t, x in enumerate(text)]
    turns += [(2, 0, "user", "a"), (6, None, None, None)]
    log = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r.text for r in conversations.maximal_conversations(log).collect()}
    assert set(found) == {2, 4, 5, 6}
    assert found[2] == "<|user|>\na\n<|assistant|>\nb\n<|user|>\nc\n"
    assert conversations.maximal_conversations(log.limit(0)).count() == 0


def test_chat_texts_equal_a_plain_version(spark):
    # Made-up chat turns for the test, some with text that looks like the start of a turn.
    rng = random.Random(5)
    texts = ["a", "b", "", None, "x <|assistant|> y", "<\\|user|>", "<\\\\|"]
    turns = []
    for conversation in range(150):
        for turn in range(rng.randint(1, 4)):
            turns += [(conversation, rng.choice([turn, turn, None]), rng.choice(["user", None]), rng.choice(texts[:4 + turn]))] * rng.randint(1, 2)
    turns += [(None, n, "user", text) for n, text in enumerate([*texts, "only here", "only here"])]
    schema = "conv_id long, turn int, role string, text string, place string"
    found = conversations.maximal_conversations(spark.createDataFrame([(*t, "extra") for t in turns], schema)).collect()

    def order(turn):
        return [(x is not None, x) for x in turn]

    logged = {c: tuple(t[2:] for t in sorted({t for t in turns if t[0] == c}, key=lambda t: order(t[1:]))) for c in range(150)}
    begun = {x[:n] for x in logged.values() for n in range(1, len(x))}
    kept = {}
    for c, x in logged.items():
        if x not in begun:
            kept.setdefault(x, c)
    kept |= {(t[2:],): None for t in turns if t[0] is None and (t[2:],) not in begun | set(kept)}

    def chat(x):
        return "".join(f"<|{role or 'user'}|>\n{re.sub(r'<(?=\\*[|])', lambda m: '<' + chr(92), text or '')}\n" for role, text in x)

    assert Counter((r.conv_id, r.n_turns, r.text) for r in found) == Counter((c, len(x), chat(x)) for x, c in kept.items())
    assert any(r.conv_id is None for r in found)


def test_packing_sends_no_rows_of_documents_to_all_tasks(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    try:
        plan = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"SortMergeJoin \[row#", plan) and not re.search(r"BroadcastHashJoin \[(row|round)#", plan)
