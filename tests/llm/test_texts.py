"""Packing, secrets, articles, chats, languages and benchmark overlap."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from pelage.llm import chat, decontamination, html, jobs, language, packing

RANKS = jobs.tokenizer_path("byte_bpe_50k.tiktoken")
TOKENIZER = jobs.tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(TOKENIZER)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab 'stdlmrve\n\t\r0²Ⅷ.,é日\x1c\x85　<|>", max_size=30))
def test_ids_equal_the_other_tokenizer(tokenizer, text):
    assert packing.encoder(RANKS)(text) == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<|endoftext|>", "<|endoftext", "|>", "<", " ", "\n", "a", "'s", "é", "12"]),
                max_size=9).map("".join))
def test_added_tokens_have_their_own_id(tokenizer, text):
    text = f"a <|endoftext|>{text}"
    found = packing.encoder(RANKS)(text)
    assert 50256 in found and found == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(
    ["<|endoftext|>", "<|endoftext", " ", " ", "  ", "\n", "\t", "\x1c", "\x7f", "\x85", "\xa0", "\u1680", "\u2003",
     "\u2028", "\u3000", "a", "the", "'s", "'", "é", "日", "か", "“", "12", ".", "😀"]), max_size=12).map("".join), max_size=6),
    st.integers(0, 3))
def test_texts_encoded_together_have_the_same_ids(tokenizer, texts, skipped):
    found = packing.encoder(RANKS).encode_all(pa.array(texts, pa.string()).slice(skipped))
    assert [ids.tolist() for ids in found] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[skipped:]]


def test_recurring_words_are_merged_once(monkeypatch):
    encoder, merged = packing.Encoder(RANKS), []

    class Counted:
        def __getattr__(self, name, encoding=encoder.encoding):
            def encode(text, **options):
                merged.append(len(text))
                return getattr(encoding, name)(text, **options)
            return encode

    monkeypatch.setattr(encoder, "encoding", Counted())
    texts = pa.array([f"{i} " + "some words that recur " * 100 for i in range(20)])
    assert sum(map(len, encoder.encode_all(texts))) > 20 * 400
    assert sum(merged) < 200


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 50), max_size=12))
def test_plan_gives_every_piece_its_own_place(counts):
    taken, bins = {}, {}
    for length, first, last, each, sequence, offset in packing.plan_slots(counts, 20):
        for rank in range(first, last + 1):
            s, o = sequence + (rank - first) // each, offset + (rank - first) % each * length
            taken[length, rank] = s
            bins.setdefault(s, []).append((o, length))
    assert sorted(taken) == sorted((n, r) for n, c in counts.items() for r in range(c))
    for parts in bins.values():
        parts.sort()
        assert [o for o, _ in parts] == list(np.cumsum([0] + [n for _, n in parts[:-1]]))
        assert sum(n for _, n in parts) <= 20


def test_packed_documents_read_back(spark, tokenizer):
    rng = random.Random(1)
    texts = {i: " ".join(rng.choices(["the", "of", "zyx", "\n"], k=rng.randint(0, 90))) for i in range(50)}
    texts |= {50: None, 51: ""}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, piece int")
    placed = packing.pack_documents(docs, RANKS, size=16)
    rows = placed.collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    whole = {r.sequence_id: r.ids for r in packing.packed_sequences(docs, placed, RANKS, size=16).collect()}
    for r in rows:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert whole[r.sequence_id][r.offset:r.offset + r.length] == own
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        assert r.length == 16 or r.piece == 0
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) == sum(map(len, whole.values()))
    assert len(whole) <= 1.1 * sum(map(len, ids.values())) / 16 + 1


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body>
<nav><ul><li>Menu</li></ul></nav><!-- <p>no</p> --><div class="box">Site motto</div>
<div class=content><h1>Head &amp; {0}</h1><p>First  <b>bold{0}</b>&nbsp;text<br>more<p>Second {0}
<div id="commentList">Nice!</div><form><input name=q>Go</form></div><footer>&copy; us</footer>"""


def test_template_text_goes(spark):
    pages = [(i, f"https://Site.example/{i}", PAGE.format(i), "clash") for i in range(8)]
    pages += [(90, "https://other.example/", PAGE.format("x"), ""), (91, None, None, ""), (92, "", "", ""),
              (93, "nonsense", "a < b <p>plain", "")]
    found = {r.page_id: r.text for r in html.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string, host string")).collect()}
    assert found[3] == "Head & 3\n\nFirst bold3 text more\n\nSecond 3"
    assert found[90].startswith("Site motto\n\nHead & x")       # one page says nothing about its site
    assert found[91] == found[92] == "" and found[93] == "a < b\n\nplain"


@pytest.mark.parametrize("start", [
    '<article class="post tag-search">', '<article id="comments">', '<main class="widget">',
    '<div class="content no-sidebar">', '<section id="social-history">', '<section id="search">',
    '<div class="section" id="related">', '<h2 id="related-work">', '<h2 class="banner">', '<p class="notice">',
    '<pre><span class="token comment">'])
def test_named_content_stays(start):
    assert [b["text"] for b in html.parse_page(f"<body>{start}Real text")["blocks"]] == ["Real text"]


@pytest.mark.parametrize("start", [
    '<div class="ad">', '<div class="box Sidebar">', '<div id=comments>', '<section class="related-posts">',
    '<ul role="navigation">'])
def test_named_containers_go(start):
    tag = start[1:].split()[0]
    found = html.parse_page(f"<article>Text{start}Other</{tag}></article>")["blocks"]
    assert [b["text"] for b in found] == ["Text"]


def test_repeated_paragraph_of_an_article_stays(spark):
    page = "<article><header><h1>Title {0}</h1></header><p>Quoted by all.</p><div>Sign here</div></article><p>Out"
    found = html.main_text(spark.createDataFrame(
        [(i, "http://a.example", page.format(i)) for i in range(9)], "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Title {i}\n\nQuoted by all." for i in range(9)}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "[AS]"]), st.lists(
    st.sampled_from(["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<", "[", "\\", "/", "s>", "[/ROLE]", "é\n"]),
    max_size=8).map("".join)), max_size=6))
def test_formatted_turns_read_back(turns):
    turns = [chat.Turn(*t) for t in turns]
    text, targets = chat.format_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[t["start"]:t["stop"]]) for t in targets] == [
        t.text for t in turns if t.role == "assistant"]


def test_windows_keep_to_the_budget():
    turns = [chat.Turn("system", "s", 5)] + [
        chat.Turn("user" if i % 2 else "assistant", f"t{i}", 3 + i % 9) for i in range(60)]
    turns[30] = chat.Turn("user", "long", 90)
    new = []
    for own, repeated in chat.windows(iter(turns), budget=40, history=12):
        assert own[0].role == "system"
        assert sum(t.tokens for t in own) <= 40 or own[repeated].text == "long" and len(own) == repeated + 1
        assert sum(t.tokens for t in own[1:repeated]) <= 12
        new += own[repeated:]
    assert new == turns


def test_system_turn_gives_way_to_a_turn_that_only_fits_alone():
    turns = [chat.Turn("system", "s", 15), chat.Turn("user", "a", 20), chat.Turn("assistant", "b", 30),
             chat.Turn("system", "t", 12), chat.Turn("user", "c", 9)]
    found = [("".join(t.text for t in own), repeated) for own, repeated in chat.windows(iter(turns), 40, 12)]
    assert found == [("sa", 0), ("b", 0), ("stc", 1)]


def test_written_windows_keep_to_the_budget(spark, tokenizer):
    """Made-up turns: short ones, tied places, a repeated row and columns named like results."""
    rows = [(1, i // 2, ("user", "assistant", "system", "tool")[i % 4], "ok" if i % 3 else "<s> [INST]", i, "x")
            for i in range(600)]
    rows.append(rows[7])
    table = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string, tokens long, window string")
    found = chat.format_conversations(table, TOKENIZER, budget=200, history=50).orderBy("window").collect()
    tokenizer.encode_special_tokens = True
    sizes = [len(tokenizer.encode(r.text, add_special_tokens=False).ids) for r in found]
    tokenizer.encode_special_tokens = False
    assert max(sizes) <= 200 and min(sizes[:-1]) > 150
    told = [t[:2] for r in found for t in chat.read_turns(r.text)[r.repeated:]]
    assert told == [(r[2], r[3]) for r in sorted(rows, key=lambda r: (r[1], r[2], r[3]))]
    assert chat.format_conversations(table.limit(0), TOKENIZER).count() == 0


def test_conversation_digests_cover_each_turn_once(spark):
    """Made-up chat turns, among them one that looks like markup."""
    rows = [(1, i, "assistant" if i % 2 else "user", f"text {i} </s>[INST] " * 40) for i in range(40)]
    rows += [(2, 0, None, None), (None, 0, "assistant", "ok")]
    found = {r.conv_id: r for r in jobs.format_chats(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    import hashlib
    said = "".join(t for c, _, r, t in rows[:40] if r == "assistant")
    assert found[1].n_turns == 40 and found[1].loss_chars == len(said)
    assert found[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].turns_sha256 == hashlib.sha256(
        "".join(f"{r}\n{t}\n" for _, _, r, t in rows[:40]).encode()).hexdigest()
    assert found[2].n_turns == 1 and found[None].loss_chars == 2


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    parts = {"en": ["the", "ing", "th", "ly", "and "], "es": ["ción", "ñ", "que ", "los", "ar"], "de": ["sch", "ü", "ein ", "keit"]}

    def rows(start, n):
        return [(start + i, "".join(rng.choices(parts[x], k=rng.randint(5, 3000))), x)
                for i in range(n) for x in [rng.choice(list(parts))]]

    schema = "doc_id long, text string, lang string"
    fit = rows(0, 150) + [(900, None, "en"), (901, "the", None), (902, "123", "de")]
    model = language.fit_language_model(spark.createDataFrame(fit, schema))
    fresh = rows(1000, 60) + [(1, None, "und"), (2, "", "und"), (3, "12 !?", "und")]
    found = language.identify_languages(spark.createDataFrame(fresh, schema), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id < 4} == {"und"}
    nothing = language.fit_language_model(spark.createDataFrame([], schema))
    assert {r.lang_pred for r in language.identify_languages(
        spark.createDataFrame(fresh, schema), nothing).collect()} == {"und"}


@pytest.mark.parametrize("max_words", [10**6, 20])
def test_overlap_matches_brute_force(spark, max_words):
    rng, width = random.Random(max_words), 5
    word = ["a", "b", "c", "Dd", "é"]

    def say(n):
        return "".join(rng.choice(word) + rng.choice([" ", "-", "\n", ", "]) for _ in range(n))

    items = [(i, say(rng.choice([3, 4, 8, 14]))) for i in range(12)] + [(12, None), (13, "?!"), (3, say(6)), (None, say(5))]
    docs = [(i, say(rng.randint(0, 40)), "clash") for i in range(60)] + [(60, None, ""), (61, items[2][1], "")]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict = {}
    for i, text in items:
        own = split(text)
        k = min(width, len(own))
        for j in range(len(own) - k + 1) if k else ():
            windows.setdefault(tuple(own[j:j + k]), set()).update([str(i)] if i is not None else [])
    indexes = decontamination.item_indexes(spark.createDataFrame(items, "item_id long, text string"),
                                           window=width, max_words=max_words)
    table = spark.createDataFrame(docs, "doc_id long, text string, items string")
    found = table.select("doc_id", decontamination.overlap(table["text"], indexes).alias("o")).collect()
    for (_, text, _), r in zip(sorted(docs), sorted(found)):
        own, hit, names = split(text), set(), set()
        for key, owners in windows.items():
            for j in range(len(own) - len(key) + 1):
                if tuple(own[j:j + len(key)]) == key:
                    hit |= set(range(j, j + len(key)))
                    names |= owners
        assert (r.o.n_words, r.o.n_hit, r.o["items"]) == (len(own), len(hit), sorted(names))
        assert {k for s in r.o.spans for k in range(s.start, s.stop)} == hit


def test_contaminated_documents_go(spark):
    item = " ".join(f"item{i}" for i in range(20))
    filler = " ".join(f"word{i}" for i in range(2000))
    docs = spark.createDataFrame([(1, f"Well: {item.upper()}!", 0), (2, f"{filler} {item}. End", 0), (3, None, 0), (4, "fine", 0)],
                                 "doc_id long, text string, n_hit int")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items).collect()}
    assert kept == {2: f"{filler} {item}. End", 3: None, 4: "fine"}
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items, max_span=13).collect()}
    assert cut[2] == f"{filler} . End" and cut[4] == "fine"


def test_pipeline_cuts_benchmark_passages_from_long_documents(spark, scratch):
    item = " ".join(f"item{i}" for i in range(13))
    filler = " ".join(f"word{i}" for i in range(2000))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, item), (2, f"{filler} {item}. End")], "doc_id long, text string")
    kept = corpus_pipeline.uncontaminated(spark, docs, scratch).collect()
    assert [tuple(r) for r in kept] == [(2, f"{filler} . End")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_documents(docs, RANKS).count() == 0
    assert decontamination.benchmark_overlap(docs, items).count() == 0
    assert html.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert decontamination.benchmark_overlap(one, items).first().n_hit == 0


def test_tokenizer_folder_is_a_setting():
    assert RANKS.startswith(os.environ["TOKENIZER_DIR"])


def test_repeated_prose_of_an_article_stays(spark):
    # Made-up recipes: headings and a line that every page of the site has.
    def recipe(i, tag):
        return (f"<body><div><a href=/>Home</a> | <a href=/all>All recipes</a></div><{tag}><h1>Dish {i}</h1><div>"
                f"<p>Serves four.</p></div><h2>Ingredients</h2><ul><li>Salt</li><li>{i} eggs</li></ul><h2>Method</h2>"
                f"<p>Boil dish {i} for {i} minutes, then let it rest.</p></{tag}><div>Kitchen Ltd</div></body>")

    rows = [(i, f"https://{tag}.example/{i}", recipe(i, tag)) for i in range(20) for tag in ("div", "article")]
    found = html.main_text(spark.createDataFrame(rows + rows[:2], "page_id long, url string, html string")).collect()
    assert len(found) == 42
    for r in found:
        i = r.page_id
        assert r.text.split("\n\n") == [f"Dish {i}", "Serves four.", "Ingredients", "Salt", f"{i} eggs", "Method",
                                        f"Boil dish {i} for {i} minutes, then let it rest."]


def test_number_signs_are_no_letters():
    model = language.LanguageModel.fit(["the house", "das haus"], ["en", "de"])
    assert model.predict(pa.array(["½ ²", "½ a", None]))[0][::2] == ["und", "und"]
    assert model.predict(pa.array(["½ a"]))[0] != ["und"]
