"""The operators on small made-up texts, against the plainest way to the same answer.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from plain_answers import base_spans, near_duplicate_components, nearest, quality_base, without_repeats

from bazaarlens.llm import language, pieces, repeated_passages
from bazaarlens.llm.components import components
from bazaarlens.llm.label_model import estimate_accuracies
from bazaarlens.llm.mixing import mix_sources
from bazaarlens.llm.near_duplicates import _links_by_rare_shingles as near_duplicate_links
from bazaarlens.llm.near_duplicates import near_duplicates
from bazaarlens.llm.neighbours import fit_centres, nearest_neighbours
from bazaarlens.llm.personal_data import find_personal_data, mask_personal_data, masked
from bazaarlens.llm.quality_classifier import classify_quality
from bazaarlens.llm.quality_rules import judge_quality
from bazaarlens.llm.repeated_passages import passage_digests, remove_repeated_passages
from bazaarlens.llm.sharding import shard_documents
from bazaarlens.llm.suffix_arrays import common_prefixes, suffix_array
from corpus_pipeline import distinct_documents, mixed_documents

#: Columns that operators also use inside, to see that they don't clash.
SCHEMA = "doc_id long, text string, lang string, source string, key string, shard string, component string, n string"


def prose(random: random.Random, words: int) -> str:
    return " ".join("".join(random.choices("abcdefghiklmnoprstuvw", k=random.randint(2, 9))) for _ in range(words))


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 90)
    near = [" ".join(w if i != at else "changed" for i, w in enumerate(base.split())) for at in (3, 60, 118)]
    contact = "mail ann.b@example.org, ip 10.1.2.3 or 300.1.1.1, card 4111 1111 1111 1111, call +44 20 7946 0958"
    return [
        None, "", " \n\t ", "one", "one", base, base, base.upper(), *near, f"{prose(rng, 50)} {passage}", f"{passage} {prose(rng, 50)}",
        passage + passage, "a b c d e " * 40, "line one\nline one\nline one\nother\n", contact, contact * 3, "żółć ünï 漢字 𝔘 " * 60,
        "#$% && <<>> " * 20, prose(rng, 30_000), "x" * 5000, " \u0085 \x00 y",
    ]


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", None, "de")[i % 3], ("src0", "src1", None)[i % 3], "k", "s", "c", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_measures(docs, texts):
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    found = by_id(judge_quality(docs))
    assert {i: tuple(r[x] for x in names) for i, r in found.items()} == {i: quality_base(t) for i, t in enumerate(texts)}
    assert not any(r["kept"] for r in found.values() if r["base_failed"])
    assert found[5]["kept"] and not found[19]["kept"]


def test_near_duplicates(docs, texts):
    found = by_id(near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == near_duplicate_components(dict(enumerate(texts)))
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_near_duplicates_around_one_template(spark):
    rng = random.Random(11)
    template = prose(rng, 200)
    texts = []
    for _ in range(60):
        own = prose(rng, rng.randint(44, 70))
        texts += [f"{template} {own}", f"{template} {own} {prose(rng, 30)}"] if rng.random() < 0.3 else [f"{template} {own}"]
    rng.shuffle(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = near_duplicate_components(dict(enumerate(texts)))
    assert 30 < len({root for _, root in expected.values()}) < len(texts)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(near_duplicates(table)).items()} == expected


def test_settled_near_duplicates_are_not_compared_again(spark, monkeypatch):
    rng = random.Random(16)
    template, copied = prose(rng, 200), prose(rng, 300)
    texts = [copied, f"{copied} more", *(f"{template} {prose(rng, 60)}" for _ in range(20))]
    links, again = near_duplicate_links, []

    def watched(rare, sets, *others):
        again.extend(r["doc_id"] for r in sets.select("doc_id").collect())
        return links(rare, sets, *others)

    monkeypatch.setattr("bazaarlens.llm.near_duplicates._links_by_rare_shingles", watched)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = near_duplicate_components(dict(enumerate(texts)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(near_duplicates(table)).items()} == expected
    assert expected[1][1] == 0 and again and not {0, 1} & set(again)


def test_distinct_documents_need_no_ids_of_their_own(spark):
    rng = random.Random(15)
    texts = [prose(rng, 40) for _ in range(5)]
    rows = [*zip((None, None, 1, 1, 2), texts), (1, texts[3]), (3, texts[0]), (None, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["text"] for r in distinct_documents(spark, docs, "").collect()) == sorted(texts)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 40)] + [(7, 7), (70, None)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 0 for i in range(40)}


def test_repeated_passages(docs, texts):
    found = by_id(passage_digests(remove_repeated_passages(docs, length=50)))
    expected = dict(enumerate(without_repeats(texts, 50)))
    assert {i: tuple(r)[1:] for i, r in found.items()} == expected


def test_a_passage_of_many_documents_is_no_single_tasks_work(spark, monkeypatch):
    rng = random.Random(12)
    passage, tails = prose(rng, 60)[:300], [prose(rng, 30)[:150] for _ in range(40)]
    texts = [f"{prose(rng, 50)} {passage}{tails[i % 40]} {prose(rng, 50)}" for i in range(400)]
    compare = repeated_passages._compare

    def watched(length):
        def run(batches):
            batches, sizes = list(batches), Counter()
            for batch in batches:
                for anchor, part in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                    sizes[anchor] += len(part)
            assert max(sizes.values(), default=0) <= 1 << 16
            yield from compare(length)(iter(batches))

        return run

    monkeypatch.setattr(repeated_passages, "_compare", watched)
    found = by_id(passage_digests(remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))))
    assert {i: tuple(r)[1:] for i, r in found.items()} == dict(enumerate(without_repeats(texts, 400)))


def test_a_frequent_passage_is_compared_piece_by_piece(spark, docs, texts, monkeypatch):
    halved, grown = repeated_passages._halved, []

    def watched(pieces, reach):
        halves = halved(pieces, reach)
        grown.append((reach, pieces.count(), halves.count()))
        return halves

    monkeypatch.setattr(repeated_passages, "_halved", watched)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 40)
    found = by_id(passage_digests(remove_repeated_passages(docs, length=50)))
    assert {i: tuple(r)[1:] for i, r in found.items()} == dict(enumerate(without_repeats(texts, 50)))
    assert len(grown) > 1 and all(after <= 2 * before for _, before, after in grown)


@pytest.mark.parametrize("letters", ["ab", "a", "abcdefgh"])
def test_suffix_array_and_common_prefixes(letters):
    rng = random.Random(len(letters))
    for size in (1, 2, 9, 300):
        text = "".join(rng.choices(letters, k=size)).encode()
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        before, shared = common_prefixes(data, order)
        for i in range(size):
            pair = (text[i:], text[before[i] :]) if before[i] >= 0 else ("", "")
            assert shared[i] == len(os.path.commonprefix(pair))


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8) for i in range(400)}
    vectors[30] = vectors[31] = vectors[40]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in vectors.items()), *odd], "vec_id long, embedding array<double>")
    queries = list(range(0, 400, 20))
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    expected = nearest(vectors, queries, 10)
    got = {q: [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in queries}
    hits = sum(len(set(got[q]) & set(expected[q])) for q in queries)
    assert hits >= 0.9 * 10 * len(queries) and len(found) == 10 * len(queries)
    assert [i for i, _ in got[40][:2]] == [30, 31]


def test_neighbours_of_groups_far_from_all_others(spark):
    rng = np.random.default_rng(5)
    groups = [rng.normal(size=8) * 50 for _ in range(30)]
    vectors = {i: groups[i % 30] + rng.normal(size=8) for i in range(3000)}
    for i in range(3000, 3004):
        vectors[i] = 5000 + rng.normal(size=8)
    vectors[3004] = np.full(8, -9000.0)
    schema = "vec_id long, embedding array<double>"
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], schema)
    queries = [*range(0, 3000, 50), 3000, 3004]
    found = nearest_neighbours(table, table.where(f"vec_id IN {tuple(queries)}")).collect()
    got = {q: {r["vec_id"] for r in found if r["query_id"] == q} for q in queries}
    expected = nearest(vectors, queries, 10)
    assert all(len(got[q]) == 10 for q in queries)
    assert {3001, 3002, 3003} <= got[3000]
    assert sum(len(got[q] & {i for i, _ in expected[q]}) for q in queries) >= 0.9 * 10 * len(queries)
    few = table.where("vec_id > 2996")
    assert nearest_neighbours(few, few).count() == 8 * 7
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_lists_stay_short_as_the_table_grows():
    rng = np.random.default_rng(6)
    for size in (4000, 16000):
        sample = rng.normal(size=(size, 8))
        centres = fit_centres(sample, 256)
        assert size / 256 <= len(centres.points) <= size / 128
        _, lists, home = centres.near(sample, 1.2, 8)
        assert np.bincount(lists[home]).max() <= 4 * 256


def test_pieces_match_the_library_and_cover_the_text(docs, texts):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode(docs, model)
    decoded = by_id(pieces.decode(encoded, model))
    for i, r in by_id(encoded).items():
        data = (texts[i] or "").encode()
        assert r["ids"] == plain.encode(texts[i] or "", add_eos=True)
        assert decoded[i]["text"] == plain.decode(r["ids"])
        spans = list(zip(r["starts"], r["ends"]))
        assert all(0 <= a <= b <= len(data) for a, b in spans)
        assert b"".join(data[a:b] for a, b in spans) == data


def test_pieces_of_a_model_that_rewrites_characters(texts):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as model_format

    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto = model_format.ModelProto.FromString(file.read())
    rewriting = model_format.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec
    proto.normalizer_spec.CopyFrom(rewriting)
    model = proto.SerializeToString()
    plain, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.codec(model)
    for text in [*texts, "ＡＢＣ  ｶﾞ ①½ ﬁne e\u0301", "\u3000wide\u200b  space\t", "㍿ 株", "①"]:
        data = (text or "").encode()
        ids, starts, ends = own.encode(data)
        assert ids.tolist() == plain.encode(text or "", add_eos=True)
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all() and (ends <= len(data)).all()
    text = "a ﬁne ＡＢＣ"
    ids, starts, ends = own.encode(text.encode())
    sources = "".join(text.encode()[a:b].decode() for a, b in sorted(set(zip(starts.tolist(), ends.tolist()))))
    assert sources.replace(" ", "") == text.replace(" ", "")
    normal, _, _ = own._normalise(text.encode())
    assert normal.decode() == rules.Normalize(text)


def test_digests_of_pieces(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = pieces.encode(docs, model)
    decoded, digests = by_id(pieces.decode(encoded, model)), by_id(pieces.digests(encoded, model))
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for i, r in by_id(encoded).items():
        spans = np.array([*r["starts"], *r["ends"]], "<i4").tobytes()
        said = " ".join(map(str, r["ids"])).encode()
        assert tuple(digests[i]) == (i, len(r["ids"]), sha(said), sha(decoded[i]["text"].encode()), sha(spans))


def test_language(spark, docs):
    rng = random.Random(1)
    words = {"en": "the of and with from have this".split(), "de": "der und mit nicht eine auch sich".split()}
    text = lambda lang: " ".join(rng.choices(words[lang], k=rng.randint(5, 60)))
    shown = [(text(lang), lang) for lang in words for _ in range(150)]
    model = language.fit([t.encode() for t, _ in shown], [lang for _, lang in shown])
    fresh = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    found = by_id(language.identify(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), model))
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in fresh]) > 0.95
    odd = by_id(language.identify(docs, model))
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (0, 1, 2))
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.identify(docs, language.fit([], [])).where("lang_pred != 'und'").isEmpty()


def test_personal_data(docs, texts):
    base = {"email", "ip", "card", "phone"}
    found = by_id(find_personal_data(docs))
    for i, r in found.items():
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] in base] == base_spans(texts[i])
    masked = by_id(mask_personal_data(docs))
    assert "example.org" not in masked[16]["text"] and "[EMAIL]" in masked[16]["text"]
    assert masked[5]["text"] == texts[5] and masked[0]["text"] is None


def test_ibans_before_words_in_capitals():
    # Made-up letters around the example numbers that banks publish.
    text = "AB12 CODE AT61 1904 3002 3457 3201 BIC ES91 2100 0418 4502 0005 1332 BANK DE89370400440532013000 NO93 8601 1117 947 EUR"
    assert masked(text) == "AB12 CODE [IBAN] BIC [IBAN] BANK [IBAN] [IBAN] EUR"
    assert masked("AT61 1904 3002 3457 3202 BIC") == "AT61 1904 3002 3457 3202 BIC"


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(3)
    copies = [prose(rng, 10) for _ in range(12)]
    rows = [(i, copies[i % 12] if i % 3 else prose(rng, 8)) for i in range(600)] + [(900, None), (901, "")]
    found = by_id(shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 7))
    sizes = Counter(r["shard"] for r in found.values())
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in found.values() if r["shard"] == shard) == list(range(size))
    groups = {text: Counter(found[i]["shard"] for i, t in rows if t == text) for text in {t for _, t in rows} & {*copies}}
    assert sum(max(g.values()) for g in groups.values()) > 0.5 * sum(g.total() for g in groups.values())


def test_copies_share_a_shard_that_has_room(spark):
    rows = [(i, f"copy {i % 20}" if i < 4000 else f"single {i}") for i in range(12_000)]
    found = by_id(shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4))
    assert all(len({found[i]["shard"] for i in range(group, 4000, 20)}) == 1 for group in range(20))


def test_mix_reaches_the_weights(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randint(5, 60)), "en" if i % 10 else "de", "big" if i % 3 else "small") for i in range(2000)]
    docs = spark.createDataFrame([*rows, (9000, None, None, None)], "doc_id long, text string, lang string, source string")
    weights = {"lang": {"en": 3, "de": 1}}
    mixed = mix_sources(docs, ["lang", "source"], weights, budget_share=0.3).collect()
    tokens = Counter()
    for r in mixed:
        tokens[r["lang"]] += len(r["text"].split())
    total = sum(len(t.split()) for _, t, _, _ in rows)
    own = sum(len(t.split()) for _, t, lang, _ in rows if lang == "de")
    assert tokens["de"] == pytest.approx(min(0.3 * total / 4, 2 * own), abs=120)
    assert tokens.total() == pytest.approx(0.3 * total, abs=250)
    assert max(Counter((r["doc_id"], r["epoch"]) for r in mixed).values()) == 1


def test_quality_classifier(spark, docs):
    rng = random.Random(6)
    good = [prose(rng, 80) for _ in range(150)]
    bad = [" ".join(rng.choices(["BUY!!!", "#$%", "<<&>>", "NOW!!"], k=60)) for _ in range(50)]
    table = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    found = by_id(classify_quality(table))
    assert np.mean([found[i]["kept"] == (i < 150) for i in found]) > 0.95
    odd = by_id(classify_quality(docs))
    assert all(odd[i]["score"] == 0 for i in (0, 1, 2))


@pytest.mark.parametrize(
    "operator",
    [
        judge_quality, near_duplicates, remove_repeated_passages, find_personal_data, shard_documents, classify_quality,
        lambda docs: mix_sources(docs, ["lang", "source"], {}),
    ],
)
def test_empty_tables_give_no_rows(docs, operator):
    assert operator(docs.where("false")).isEmpty()


def test_planted_accuracies_are_found(spark):
    rng = random.Random(21)
    planted = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.65}
    votes = []
    for _ in range(20_000):
        truth = rng.choice([1, -1])
        votes.append(tuple(0 if rng.random() < 0.2 else truth if rng.random() < right else -truth for right in planted.values()))
    table = spark.createDataFrame(votes, "a int, b int, c int, d int")
    found = estimate_accuracies(table, dict.fromkeys(planted, 0.7))
    assert found == pytest.approx(planted, abs=0.03)


def test_languages_never_seen_are_rejected(spark):
    rng = random.Random(5)
    sounds = {x: [a + b for a in c for b in v] for x, c, v in (("aa", "bdfgkl", "aeio"), ("bb", "mnprst", "aeou"), ("new", "bdmnvz", "aiuy"))}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(15, 200)))
    shown = [(text(lang), lang) for lang in ("aa", "bb") for _ in range(200)]
    model = language.fit([t.encode() for t, _ in shown], [lang for _, lang in shown])
    fresh = [(i, text(lang)) for i, lang in enumerate(["aa", "bb", "new"] * 60)]
    docs = spark.createDataFrame(fresh, "doc_id long, text string")
    found = by_id(language.identify(docs, model))
    assert not any(found[i]["rejected"] for i in found if i % 3 < 2)
    assert np.mean([found[i]["rejected"] for i in found if i % 3 == 2]) > 0.95
    assert language.keep_known(docs, model).count() < 125


def test_a_branch_gives_nothing_to_leaves_of_weight_zero(spark):
    # Three levels; the hand-worked budget of 400 documents of one word each is 200 on either side.
    rows = [(i, "word", "web" if i < 400 else "books", "en" if i % 4 else "de", f"s{i % 2}", "e") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, epoch string")
    mixed = mix_sources(docs, ["domain", "lang", "source"], {"lang": {"de": 0}, "source": {"s0": 0}}, budget_share=0.5, epochs=2).collect()
    assert Counter(r["domain"] for r in mixed) == {"web": 200, "books": 200}
    assert {(r["lang"], r["source"]) for r in mixed} == {("en", "s1")} and {r["epoch"] for r in mixed} == {0}


def test_pipeline_stages_keep_columns_of_any_name(spark):
    rng = random.Random(31)
    names = "doc_id long, text string, lang string, source string, epoch string, domain string, doc_key string, key string, once string"
    rows = [(i, prose(rng, 30), "en", "src1", *"edkno") for i in range(40)]
    docs = spark.createDataFrame([*rows, rows[3], rows[3], (50, rows[4][1], "en", "src1", *"edkno"), (51, None, None, None, *"edkno")], names)
    distinct = distinct_documents(spark, docs, "")
    assert distinct.columns == docs.columns
    found = [tuple(r) for r in distinct.collect()]
    assert len(found) == 41 and {r[0] for r in found} - {50} >= {*range(40)} - {4}
    mixed = mixed_documents(spark, distinct, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= {*found}
