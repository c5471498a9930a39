"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventflow.llm import captures, line_dedup, main_text, mixing, near_vectors
from eventflow.llm import pieces, quality, repeated_bytes, sharding
from eventflow.llm.blocks import blocks_of
from eventflow.llm.common import saved

SPACES = " \t\n\x0b\f\r"


def _texts():
    """Texts with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = prose(60), prose(9)
    out = [None, "", " ", "\n\n", "one", "one two three four", "x" * 5000, "ab " * 900]
    for i in range(60):
        text = prose(rng.randint(20, 150))
        if i % 4 == 0:
            text += "\n" + line.upper() + " \n" + prose(5)
        if i % 5 == 0:
            text = text[:40] + passage + text[40:]
        out.append(text)
        if i % 3 == 0:
            out.append(text)
        if i % 7 == 0:
            out.append(text + " " + prose(2))
    return out


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "ü"][i % 4], "keep") for i, t in texts.items()]
    # Extra columns named like the operators' own.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, carried string").withColumns(
        {"pile": F.lit(1), "words": F.lit("w"), "_row": F.lit(2)}
    )


def test_token_ids_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    codec = pieces.pieces(pieces.read_model(path))
    rng = random.Random(1)
    odd = ["", " ", "a▁b", "   x", " " * 50, "<s>", "\x00", "日本 語🙂", "aaaa" * 40, "=" * 70, None]
    odd += ["".join(rng.choices("ab the.,\n▁é漢🙂0<>", k=rng.randint(0, 60))) for _ in range(3000)]
    ids, bounds = codec.encode(pa.array(odd, pa.string()))
    decoded = codec.decode(ids, bounds)
    for i, text in enumerate(odd):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids[bounds[i] : bounds[i + 1]].tolist() == expected
        assert decoded[i].decode() == library.decode(expected)


def test_token_columns_round_trip(docs, texts):
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = pieces.decode(pieces.encode(docs, model), model).select("doc_id", "decoded", "carried").collect()
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in texts.items()}


def test_shards_grow_only_into_the_new_one(docs):
    rows = sharding.with_shards(docs.union(docs.limit(3)), "doc_id", 5).collect()
    assert all(r["grown_shard"] in (r["shard"], 5) and r["carried"] == "keep" for r in rows)
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.with_shards(docs.where("false"), "doc_id", 5).count() == 0


def test_jumps_beyond_the_usual_number(spark):
    ids = spark.range(2000).select(
        sharding.jump_shard(F.col("id"), 200).alias("a"), sharding.jump_shard(F.col("id"), 201).alias("b")
    )
    rows = ids.collect()
    assert all(r["a"] == r["b"] or r["b"] == 200 for r in rows) and len({r["a"] for r in rows}) == 200


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "abcd"[min(i % 9, 3)]) for i in range(3000)] + [(-1, None, None), (-2, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.with_copies(df)
    found = mix.collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mixing.with_copies(df.repartition(5)).collect())
    taken, target = Counter(), {}
    for r in found:
        assert r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - t) <= 90 for s, t in target.items())
    assert mixing.mixed(df).count() == sum(r["copies"] for r in found)
    assert mixing.mixed(df.where("false")).count() == 0


def test_quality_counts(spark, docs, texts):
    trusted = docs.where("doc_id % 3 = 0").select("doc_id")
    rows = quality.rated(docs, trusted).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        words = [w for w in text.translate({ord(c): " " for c in SPACES}).split(" ") if w]
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(SPACES)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality.rated(docs.where("false"), trusted).count() == 0


def test_shared_lines_go(docs, texts):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))
    held = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    rows = line_dedup.with_kept_lines(docs).collect()
    assert len(rows) == len(texts) and any(r["n_dropped"] for r in rows)
    for r in rows:
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if held[key(x)] < 10]
        assert (r["n_lines"], r["n_dropped"], r["kept_text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def _classes(ids, linked):
    """Smallest id reachable, and number of links, by brute force."""
    root, links = {i: i for i in ids}, Counter()
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root, links


def test_linked_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 12))
    rows = [(i, (centres[i % 6] + rng.standard_normal(12) * 0.15).tolist()) for i in range(90)]
    rows += [(100, rows[3][1]), (101, [2 * x for x in rows[3][1]])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    root, links = _classes(list(unit), lambda a, b: unit[a] @ unit[b] >= 0.95)
    odd = [(200, None), (201, []), (202, [0.0] * 12), (203, [float("nan")] * 12), (204, [None] * 12), (205, [1.0])]
    found = near_vectors.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    expected = {i: (links[i], root[i]) for i in unit} | {i: (0, i) for i, _ in odd}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


def test_vectors_are_compared_where_they_are_stored(spark, monkeypatch):
    """However many blocks there are, no vector is copied to meet the others."""
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    rng = np.random.default_rng(5)
    unit = rng.standard_normal((30, 8))[np.arange(300) % 30] + rng.standard_normal((300, 8)) * 0.2
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, 1, v.tobytes()) for i, v in enumerate(unit)], "node long, copies long, packed binary")
    blocks = saved(near_vectors._blocks(vectors), "vector-blocks")
    assert blocks.count() >= 300 / 16
    linked = near_vectors._linked(blocks, "<f8", 0.95)
    assert "Exchange" not in linked._jdf.queryExecution().executedPlan().toString()
    found = {r["node"]: r["n"] for r in linked.groupBy("node").agg(F.sum("links").alias("n")).collect()}
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert found == {i: n for i, n in enumerate(links.tolist()) if n}


def _without_repeats(texts):
    """What is left of each text, by brute force."""
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        expected[i] = bytes(x for x, g in zip(data, gone) if not g).decode(errors="surrogateescape")
    return expected


def test_repeated_bytes_go(docs, texts):
    rows = repeated_bytes.without_repeats(docs.repartition(5)).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode(errors="surrogateescape") for r in rows} == _without_repeats(texts)
    assert repeated_bytes.without_repeats(docs.where("false")).count() == 0


def test_a_common_passage_fills_no_bucket(spark, monkeypatch):
    """300 texts hold one passage between words of their own: no task gets all strings at its edges."""
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = prose(300)
    texts = [prose(150) + passage + prose(150) for _ in range(300)]
    piles, compared = [], repeated_bytes._compared

    def watched(buckets):
        piles.extend(r["count"] for r in buckets.groupBy("pile").count().collect())
        return compared(buckets)

    monkeypatch.setattr(repeated_bytes, "BUCKET", 40, raising=False)
    monkeypatch.setattr(repeated_bytes, "_compared", watched)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeated_bytes.without_repeats(df).collect()}
    assert max(piles) <= 40
    assert kept == _without_repeats(dict(enumerate(texts)))


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 700 + "\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(i, f"http://www.a{i}.example.com/x y?q={i}", page if i % 3 == 0 else f"<p>{i}</p>") for i in range(20)]
    rows += [(20, None, None), (21, "http://[bad", ""), (22, "http://a1.example.com/x y?q=1", "<p>again</p>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = captures.write_archives(df)
    index = captures.write_index(spark, folder)
    found = {r["page_id"]: r for r in captures.read_captures(spark, folder, index).collect()}
    for i, _, text in rows:
        data = (text or "").encode()
        refers = 18 if text == page and i != 18 else None
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"]) == ("revisit" if refers else "response", refers)
    payloads = {captures.fetch(spark, c)["payload"] for c in captures.lookup(index, rows[1][1])}
    assert payloads == {b"<p>1</p>", b"<p>again</p>"}


def test_archives_of_odd_pages(spark, monkeypatch):
    monkeypatch.setattr(captures, "BUNDLE_BYTES", 600)
    monkeypatch.setattr(captures, "FILE_BUNDLES", 2)
    urls = ["http://a]b.com/", "http://shop℀x.com/", "//", "http://", "mailto:x", " ", "HTTP://WWW.Ab.com:80", "http://[::1]/x", None]
    rows = [(i % 30, urls[i % len(urls)], f"<p>{i % 30}</p>") for i in range(60)]  # every page_id twice
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    folder = captures.write_archives(df)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) > 5
    index = captures.write_index(spark, folder)
    found = captures.read_captures(spark, folder, index).collect()
    assert sorted((r["page_id"], r["payload"].decode()) for r in found) == sorted((i, html) for i, _, html in rows)
    assert {r["page_id"] for r in map(lambda c: captures.fetch(spark, c), captures.lookup(index, urls[1]))} == {
        i for i, url, _ in rows if url == urls[1]
    }
    empty = captures.write_archives(df.where("false"))
    assert captures.read_captures(spark, empty, captures.write_index(spark, empty)).count() == 0


def test_labeller_on_pages_it_has_not_seen():
    rng = random.Random(77)
    pages = [page for page in (main_text.compose(rng) for _ in range(300)) if page[0]]
    found = main_text.trained().labels([blocks for blocks, _ in pages])
    right = sum((np.array(y) == f).sum() for f, (_, y) in zip(found, pages))
    assert right >= 0.98 * sum(len(y) for _, y in pages)


def test_main_text(spark):
    page = (
        "<html><body><nav><a href='/'>Home</a></nav><div class=cookie-notice>We use cookies</div><article><h1>A &amp; B</h1>"
        "<p>First  <b>bold</b>\n text.<br>Next<p>Second &lt;one&gt;.<script>var a='<p>';</script></article>"
        "<section id=comments><p>Nice!</p></section><footer>&copy; us</footer>"
    )
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(df).collect()}
    assert found[1] == "A & B\nFirst bold text. Next\nSecond <one>."
    assert found[2] == found[3] == ""


@pytest.mark.parametrize(
    "icon, held",
    [
        ("<svg class='a>b' width=10 />", ""), ("<svg/>", ""), ("<svg><title>Icon</title><path d='M0'/></svg>", ""),
        ("<title-bar>Title</title-bar>", "Title "), ("<select-box>Pick</select-box>", "Pick "), ("<select><option>One</select>", ""),
    ],
)
def test_text_behind_icons_and_custom_elements_stays(icon, held):
    found = [b.text for b in blocks_of(f"<div>{icon} Before</div><p>The article.</p><svg><path/></svg><p>Its end.</p>")]
    assert found == [f"{held}Before", "The article.", "Its end."]


ARTICLE = "<h1>Storm closes the road</h1><p>Waves broke over the wall on Monday.</p><ul><li>Leave early</li></ul>"


@pytest.mark.parametrize("holder", ["article", "main", "div id=content", "div class=post-content", "div class=article-body", "section"])
@pytest.mark.parametrize(
    "other",
    [
        "<header><p>Your local paper</p></header>",
        "<div class='cookie-banner'><p>We use cookies to make this site work.</p></div>",
        "<aside class=sidebar><h3>Most read</h3><a href=x>Fish market moves</a></aside>",
        "<section class=comments><div class=comment><p>I was there, it was terrible all day.</p></div></section>",
        "<form><label>Your mail</label><button>Subscribe</button></form>",
        "<div class=advertisement><p>Buy two tyres and get two free this week only.</p></div>",
        "<div id=footer><p>All rights reserved.</p></div>",
    ],
)
def test_only_the_article_is_main_text(holder, other):
    """Made-up pages: whatever else stands before, in or after the article is left out."""
    opened, closed = f"<{holder}>", f"</{holder.split()[0]}>"
    layouts = [other + opened + ARTICLE + closed, opened + ARTICLE + other + closed, opened + ARTICLE + closed + other]
    pages = [blocks_of(f"<nav><a href=/>Home</a></nav>{page}<footer>End</footer>") for page in layouts]
    for page, labels in zip(pages, main_text.trained().labels(pages)):
        assert [b.text for b, main in zip(page, labels) if main] == [
            "Storm closes the road", "Waves broke over the wall on Monday.", "Leave early"
        ]


# Made-up articles and texts that stand beside them.
STORIES = [
    ["Storm closes the coast road", "Waves broke over the harbour wall on Monday night and threw stones across both lanes.", "The council expects repairs to take three weeks."],
    ["How the old mill was saved", "In 1987 a group of neighbours bought the building for one pound.", "They repaired the wheel first, then the roof."],
]
BESIDE = [
    "This website stores cookies so that we can remember your choices.", "We and our partners use cookies. Accept all?",
    "Winter tyres at half price, this weekend only. Order online today!", "Sponsored: save 20% on your first order of fresh coffee.",
    "Great read, thanks! I was there on Monday too.", "Anna, 2 hours ago: I agree with you, the council is too slow. Reply",
    "© 2026 Coast Media Ltd. All rights reserved.", "Sign up to our newsletter and get the news by email.",
]


def test_wording_tells_where_names_do_not():
    """Elements have neutral names: most pages come out right, and no article is lost."""
    pages = []
    for story in STORIES:
        article = f"<div class=c3><h1>{story[0]}</h1>" + "".join(f"<p>{p}</p>" for p in story[1:]) + "</div>"
        for text in BESIDE:
            beside = f"<div class=c7><p>{text}</p></div>"
            pages += [(story, blocks_of(f"<nav><a href=/>Home</a></nav>{page}")) for page in (beside + article, article + beside)]
    labels = main_text.trained().labels([blocks for _, blocks in pages])
    found = [(story, [b.text for b, main in zip(blocks, kept) if main]) for (story, blocks), kept in zip(pages, labels)]
    assert all(set(story) & set(text) for story, text in found)
    assert sum(story == text for story, text in found) >= 0.8 * len(found)
