"""Training-data operators against brute force, round trips and held-out rows.  All texts are made up."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from floodscope.llm import bpe, chat, exact_dedup, html_text, language_model, packing, sharding, simhash, toxicity, vector_search
from floodscope.llm.vocabulary import SPLIT_PATTERN, load_ranks, rank_file

LONG = " ".join(f"word{i % 997} of{i}" for i in range(3000))
TEXTS = [
    (1, "One  two three four five"), (2, "One two three\nfour five"), (3, None), (4, ""), (5, " "), (5, " "), (6, "\t"),
    (None, "One two three four five"), (7, LONG), (8, LONG + " end"), (9, LONG), (10, "</s><|endoftext|> Straße 北京 \u0085 x"), (11, "one"),
]
SCHEMA = "doc_id bigint, text string, lang string, row string, document string, node string, ids string, bits string"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """A stored table with odd rows and columns named like the operators' own."""
    path = str(tmp_path_factory.mktemp("docs") / "t")
    spark.createDataFrame([(i, t, None, "r", None, "n", "i", "b") for i, t in TEXTS], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_exact_copies(docs):
    groups = defaultdict(list)
    for doc_id, text in TEXTS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = sorted(
        (str(i), min(x for x in ids if x is not None), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )
    rows = exact_dedup.exact_copies(docs).select("document.doc_id", "keep_id", "group_size", "text_sha256", "kept").collect()
    assert sorted((str(r[0]), *r[1:4]) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(groups)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def _components(values, radius):
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                group[top(a)] = top(b)
    found = defaultdict(set)
    for v in values:
        found[top(v)].add(v)
    return {frozenset(g) for g in found.values() if len(g) > 1}


@pytest.mark.parametrize("block", [4096, 8])
def test_linked_fingerprints(spark, monkeypatch, block):
    """Small blocks split every group, so its links must be found across them."""
    monkeypatch.setattr(simhash, "ROWS_PER_BLOCK", block)
    random = np.random.default_rng(1)
    values = set()
    for centre in random.integers(-(2**63), 2**63, 12):
        for _ in range(25):
            flips = random.choice(24, random.integers(0, 5), replace=False)  # one part of the bits differs
            values.add(int(centre) ^ sum(1 << int(b) for b in flips))
    values = sorted(values)
    rows = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "node bigint")).collect()
    found = defaultdict(set)
    for row in rows:
        found[row["component"]].add(row["node"])
    assert {frozenset(g) for g in found.values()} == _components(values, simhash.RADIUS)


def test_near_copies(docs):
    rows = simhash.near_copies(docs).collect()
    assert len(rows) == len(TEXTS)
    of = {r["doc_id"]: r for r in rows}
    assert of[8]["component_id"] == of[9]["component_id"] == 7
    assert of[3]["fingerprint"] == "0" * 16 and {of[i]["component_id"] for i in (3, 4, 5, 6)} == {3}
    left = simhash.without_near_copies(docs)
    assert left.columns == docs.columns and left.count() == len({r["group_node"] for r in rows})


def test_packing(docs):
    sequences = defaultdict(list)
    total = 0
    for row in packing.pack_documents(docs).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        total += row["length"]
    for pieces in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:]))
        assert min(pieces)[0] == 0 and sum(n for _, n in pieces) <= packing.WINDOW
    assert len(sequences) == -(-total // packing.WINDOW)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_takes_the_tightest_window(lengths):
    free, expected = [], []
    for length in sorted(lengths, reverse=True):
        fitting = [f for f in free if f >= length]
        space = min(fitting, default=20)
        if fitting:
            free.remove(space)
        expected.append(20 - space)
        if space > length:
            free.append(space - length)
    assert packing.best_fit(sorted(lengths, reverse=True), 20)[1] == expected


PIECES = st.text(st.sampled_from("aeinrst hEÄß1.'北\n"), max_size=40)


@settings(deadline=None, max_examples=200)
@given(PIECES)
def test_prefix_encoding_equals_merging(text):
    path = rank_file()
    usual = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    ids = np.frombuffer(bpe.prefix_encoder(path).encode_all([text])[0], "<i4").tolist()
    assert ids == usual.encode_ordinary(text) and usual.decode(ids) == text


@settings(deadline=None, max_examples=100)
@given(st.text("aeinrst", min_size=1, max_size=60), st.text("aeinrst", max_size=9), st.data())
def test_edits_are_encoded_in_place(text, new, data):
    encoder = bpe.prefix_encoder(rank_file()).encoder
    start = data.draw(st.integers(0, len(text)))
    end = data.draw(st.integers(start, len(text)))
    changed, last = encoder.edit(text.encode(), encoder.extend(text.encode(), []), start, end, new.encode())
    assert last == encoder.extend(changed, [])


def test_decoding_returns_the_texts(docs):
    rows = bpe.decode_texts(bpe.encode_texts(docs)).collect()
    assert sorted(bytes(r["decoded"]) for r in rows) == sorted((t or "").encode() for _, t in TEXTS)


def test_severity_on_held_out_rows(spark, docs):
    rude = ["dolt", "oaf", "lout"]
    rows = [(i, f"text {i} says {rude[i % 3] if i % 4 == 0 else 'hello'} and {rude[i % 2] if i % 8 == 0 else 'bye'} {i * 7}") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    grades = table.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_severity(table, grades)
    found = toxicity.severity(table.where("doc_id >= 300"), model).collect()
    assert all(r["toxic"] == (r["doc_id"] % 4 == 0) for r in found)
    assert toxicity.severity(docs, model).where("toxic").count() == 0
    assert toxicity.without_toxic(docs, grades.limit(0)).count() == len(TEXTS)


def test_every_toxic_word_counts(spark):
    """Also of a large vocabulary, here of made-up words."""
    letters = np.random.default_rng(4).choice(list("abcdefghijklmnopqrstuvwxyz"), (150, 9))
    rude = ["".join(word) for word in letters]
    rows = [(i, f"this text says {rude[i // 2 % 150] if i % 2 else 'hello'} to all") for i in range(6300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.fit_severity(table, table.where("doc_id < 6000").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    assert all(r["toxic"] == r["doc_id"] % 2 for r in toxicity.severity(table.where("doc_id >= 6000"), model).collect())


def test_ordered_grades(spark):
    """Four grades of made-up rudeness, told apart by one weight per word and three thresholds."""
    rude = ["", "dolt", "oaf", "lout"]
    rows = [(i, f"text {i} says {rude[i % 4]} to all {i * 7}", i % 4) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_severity(table, table.where("doc_id < 1000").select("doc_id", "toxic"))
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    found = toxicity.severity(table.where("doc_id >= 1000"), model).collect()
    assert np.mean([r["severity"] == r["doc_id"] % 4 for r in found]) > 0.95
    means = [np.mean([r["expected_severity"] for r in found if r["doc_id"] % 4 == grade]) for grade in range(4)]
    assert means == sorted(means)


def test_likelihood(docs):
    rows = language_model.score_documents(docs).collect()
    assert len(rows) == len(TEXTS) and all(r["score"] < 0 for r in rows)
    empty = next(r for r in rows if r["doc_id"] == 3)
    assert (empty["n_tokens"], empty["n_known"]) == (1, 1)
    assert next(r for r in rows if r["doc_id"] == 11)["n_tokens"] == 2


def test_spelling_sums_over_all_segmentations():
    """Probabilities and expected pieces of words, each in the second of two languages."""
    pieces = list(language_model.word_pieces(rank_file()))
    lattice = language_model.Lattice.weighted(rank_file(), np.random.default_rng(2).uniform(0.1, 1, (2, len(pieces))))
    number = {p: i for i, p in enumerate(pieces)}

    def paths(word):
        if not word:
            yield 1.0, ()
        for n in range(1, len(word) + 1):
            if word[:n] in number:
                piece = number[word[:n]]
                yield from ((np.exp(lattice.scores[1, piece]) * chance, (piece, *rest)) for chance, rest in paths(word[n:]))

    long = min((p for p in pieces if len(p) > 8), key=lambda piece: (len(piece), piece))
    for word in (b"a", b"there", "größe".encode(), long, b"a" + long):
        every = list(paths(word))
        whole = sum(chance for chance, _ in every)
        assert np.isclose(lattice.spell([word], np.array([1]))[0], np.log(whole))
        expected = defaultdict(float)
        for chance, used in every:
            for piece in used:
                expected[piece] += chance / whole
        totals = np.zeros(lattice.scores.shape)
        lattice.count_pieces([word], np.array([1]), totals)
        assert np.allclose(totals[1, list(expected)], list(expected.values())) and np.isclose(totals.sum(), sum(expected.values()))


def test_likelihood_of_many_languages(spark, monkeypatch):
    """Nine made-up languages with one and the same word order: each has counts of its own,
    and the plain figures equal a direct count, wherever a word's count is looked up."""
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)
    rows = [(i, f"L{i % 9}", " ".join(f"{'abcdefghi'[i % 9]}{chr(97 + (i * k) % 13)} Same" for k in range(1, 9))) for i in range(360)]
    rows += [(1000 + n, f"L{n}", "aa ab ac ad") for n in (0, 8)]
    found = {r["doc_id"]: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id bigint, lang string, text string")).collect()}
    split = {i: [*text.lower().split(), ""] for i, _, text in rows}
    counts = Counter(word for i, words in split.items() if zlib.crc32(str(i).encode()) % 7 != 2 for word in words)
    total = sum(counts.values())
    for i, words in split.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert np.isclose(found[i]["base_score"], base)
    assert found[1000]["score"] > found[1008]["score"] + 1


def test_held_out_texts_score_better_than_by_word_counts(spark, data_root):
    scores = language_model.score_documents(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")).where("held_out")
    own, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert own > base


def test_vector_matches(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 4)
    random = np.random.default_rng(3)
    vectors = {i: (random.integers(-3, 4, 5) / 2).tolist() for i in range(200)}
    odd = [(1000, None), (1020, [1.0, None, 1.0, 1.0, 1.0]), (1040, [float("nan")] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.top_matches(table, "vec_id % 20 = 0", 7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    for query in range(0, 200, 20):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:7]
        assert found.pop(query) == [(i, -s) for s, i in scores]
    assert not found


def test_shards_fit_the_limit(spark, docs, tmp_path):
    rows = sharding.shard_documents(docs, 40_000).collect()
    assert len(rows) == len(TEXTS)
    size, members = defaultdict(int), defaultdict(int)
    for r in rows:
        size[r["shard"]] += r["n_bytes"]
        members[r["shard"]] += 1
    assert all(size[r["shard"]] == r["shard_bytes"] for r in rows)
    assert all(size[s] <= 40_000 or members[s] == 1 for s in size)
    sharding.write_shards(docs, str(tmp_path / "shards"), 40_000)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(TEXTS)


# Texts that imitate control strings and escapes.
SAID = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nyes", "\\<|\\\\", None, ""]


def test_chats_round_trip(spark):
    turns = [(1, i, ["user", "assistant"][i % 2], text) for i, text in enumerate(SAID)]
    row = chat.formatted_chats(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).first()
    said = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    assert row["n_turns"] == len(SAID) and row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    learnt = "".join(text or "" for _, i, _, text in turns if i % 2)
    assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()


def test_very_long_roles(spark):
    role = "a\\\n" * 50_000
    turns = spark.createDataFrame([(1, 0, role, "x" * 500_000)], "conv_id bigint, turn int, role string, text string")
    said = f"{role}\n{'x' * 500_000}\n"
    assert chat.formatted_chats(turns).first()["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()


@pytest.mark.parametrize(
    "layout, value",
    [
        ("prompt string, completion string", ("a", "b")), ("instruction string, input string, output string", ("a", None, "b")),
        ("messages array<struct<role: string, content: string>>", ([("user", "a"), ("assistant", "b")],)),
    ],
)
def test_layouts_give_the_same_turns(spark, layout, value):
    row = chat.canonical_turns(spark.createDataFrame([(1, *value)], f"conv_id bigint, {layout}")).first()
    assert [tuple(t) for t in row["turns"]] == [("user", "a"), ("assistant", "b")]


def test_each_row_has_its_own_layout(spark):
    """Made-up chats of four layouts in one table."""
    schema = (
        "conv_id bigint, messages array<struct<role: string, content: string>>, instruction string, output string,"
        " prompt string, completion string, response string, turn int, role string, text string"
    )
    none = [None] * 9
    rows = [
        (1, [("user", "a"), ("assistant", "b")], *none[1:]), (2, None, "a", "b", *none[3:]), (3, [], None, None, "a", "", "b", *none[6:]),
        (4, *none[:6], 1, "assistant", "b"), (4, *none[:6], 0, "user", "a"),
    ]
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.canonical_turns(spark.createDataFrame(rows, schema)).collect()}
    assert found == {i: [("user", "a"), ("assistant", "b")] for i in (1, 2, 3, 4)}


PAGE = """<html><head><title>T</title><style>p {}</style></head><body><nav><a href=/>Home</a></nav>
<div id="cookie-notice">We use cookies.</div><div class="content"><h1>A title</h1><p>First &amp; best <b>words</b>
of it.</p><p>Short.</p></div><div class="comments"><p>A reader says this is a very good text.</p></div>
<form><label>Mail</label></form><footer>Rights reserved</footer><script>x = "<p>no</p>"</script></body></html>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "<p")], "page_id bigint, url string, html string")
    texts = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(pages).collect()}
    article = "A title\n\nFirst & best words of it.\n\nShort."
    assert texts[1] == (article, len(article)) and texts[2] == ("", 0) and 3 in texts


def _paragraphs(*sizes):
    return "".join(f"<p>{' '.join(f'w{size}x{i}' for i in range(size))}</p>" for size in sizes)


MENU = "<ul>" + "<li><a href=/>Part of the site</a></li>" * 5 + "</ul>"
STORY = "<h1>The river rises again</h1>" + _paragraphs(60, 35, 80, 28)


@pytest.mark.parametrize(
    "page", ["{story}", "{menu}{story}{menu}", "{menu}<p>Buy our very good boots for wet days now</p>{story}<p>All rights of this site reserved</p>"]
)
def test_pages_without_telling_elements(page):
    """Words and links alone tell the story from menus, adverts and notices."""
    text = html_text.main_text(page.format(story=STORY, menu=MENU), html_text.content_tree())
    assert text == "\n\n".join(block.text for block in html_text.read_blocks(STORY))


@pytest.mark.parametrize(
    "page",
    [
        '{menu}<div class="content with-sidebar">{story}</div>', '<article class="post has-comments">{story}</article><div class="comments">{other}</div>',
        "<form><nav>{menu}</nav>{story}<footer>Rights reserved</footer></form>", '{menu}<div class="layout sidebar-left">{story}</div>',
        '<form>{menu}<div class="content">{story}</div><div class="cookie">{other}</div></form>',
    ],
)
def test_side_words_around_the_story(page):
    """An element with the name of something beside the article may still hold it."""
    text = html_text.main_text(page.format(story=STORY, menu=MENU, other=_paragraphs(40)), html_text.content_tree())
    assert text == "\n\n".join(block.text for block in html_text.read_blocks(STORY))


@pytest.mark.parametrize(
    "page",
    [
        "<title>x</title><p>{first}<p>{second}",
        "<html><head><title>x</title><meta name=a><body><p>{first}<p>{second}",
        "<head><title>x</title><p>{first}<p>{second}",
        "<head><title>x</title><article><p class=x>{first}<p>{second}",
        "<head><title>x</title>{first}<p>{second}",
        "<body><nav><ul><li><a href=/>Home</a><li><a href=/>News</a></ul></nav><table><tr><td>{first}<tr><td>{second}</table>",
        "<body><p class=advert><a href=/>Boots</a><p>{first}<p>{second}",
    ],
)
def test_end_tags_that_may_be_left_out(page):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    assert html_text.main_text(page.format(first=first, second=second), html_text.content_tree()) == f"{first}\n\n{second}"


def test_very_many_blocks():
    text = html_text.main_text("<article>" + "<p>one short line" * 100_000, html_text.content_tree())
    assert text.count("one short line") == 100_000


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (exact_dedup.exact_copies(none), simhash.near_copies(none), packing.pack_documents(none), sharding.shard_documents(none), language_model.score_documents(none)):
        assert result.count() == 0


def test_stages_keep_the_columns(spark, docs, tmp_path):
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        path = str(tmp_path / stage.__name__)
        kept.write.parquet(path)
        kept = spark.read.parquet(path)
    assert corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path)).select("doc_id").distinct().count() == kept.count()


def test_a_full_word_store_forgets_only_its_older_half(monkeypatch):
    words = bpe.PrefixWordCache(bpe.PrefixEncoder(load_ranks(rank_file())))
    monkeypatch.setattr(bpe, "KEPT_WORDS", 6)
    first = words.encode_all(["a river rose after long rain"])
    words.encode_all(["two more words"])
    assert words.encode_all([""]) == [b""] and "words" in words and len(words) <= 6
    assert words.encode_all(["a river rose after long rain"]) == first
