"""Operators against plain computations on small made-up rows."""

import itertools
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from jobtide.llm import decontamination, encoding, line_templates, main_text, packing, repeated_spans, simhash
from jobtide.llm import token_files, toxicity, vector_links
from jobtide.operators import buckets


def _texts(n, seed, words=60):
    pick = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "un", "sa", "vor", "el"]
    return [" ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(pick.randint(1, words))) for _ in range(n)]


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_some_mask_drops_any_three_positions():
    masks = simhash.covering_masks(3)
    differences = [sum(1 << i for i in c) for c in itertools.combinations(range(64), 3)]
    assert all(any(not d & m for m in masks) for d in differences)
    assert {m.bit_count() for m in masks} == {32}


@pytest.mark.parametrize("tile_rows", [5, 2048])
def test_fingerprint_components(spark, tile_rows):
    pick = random.Random(1)
    base = [pick.getrandbits(64) for _ in range(12)]
    prints = [b ^ sum(1 << pick.randrange(64) for _ in range(pick.randint(0, 3))) for b in base for _ in range(12)]
    prints = [p % (1 << 64) for p in prints]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = simhash.link_fingerprints(spark.createDataFrame(signed, "doc_id long, fingerprint long"), 3, tile_rows).collect()
    links = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in found} == _components(range(len(prints)), links)


@pytest.mark.parametrize("tile_rows", [7, 2048])
def test_vector_links(spark, tile_rows):
    rng = np.random.default_rng(2)
    x = np.repeat(rng.standard_normal((25, 18)), 6, axis=0)
    x = (x + 0.23 * rng.standard_normal(x.shape)).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 0.95, tile_rows).collect()
    assert {r.vec_id: r.n_links for r in found} == {i: int(close[i].sum()) - 1 for i in range(len(x))}
    assert {r.vec_id: r.component_id for r in found} == _components(range(len(x)), zip(*np.nonzero(close)))


def test_repeated_spans(spark):
    texts = _texts(40, 3)
    texts += [texts[3][:70] + " new " + texts[5][10:90], texts[7], "ha " * 80, "ha " * 70, texts[9][:49], "é" * 30 + texts[2]]
    rows = list(enumerate(texts))
    random.Random(4).shuffle(rows)
    found = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 700)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = text.encode()
        own = {k: data[k : k + 50] for k in range(len(data) - 49)}
        gone = {p for k, w in own.items() if w in seen for p in range(k, k + 50)}
        seen.update(own.values())
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), kept)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == want


def test_contained_items(spark):
    texts, items = _texts(60, 5, 200), _texts(12, 6, 40)
    for i, item in enumerate(items):
        words = item.split()
        texts[i] += " " + item.upper().replace(" ", ", ")
        words[len(words) // 2] = "changed"
        texts[20 + i] += " " + " ".join(words)

    def shingles(text):
        words = text.lower().replace(",", "").split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    want = {}
    for (d, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        share = len(shingles(item) & shingles(text)) / len(shingles(item))
        if share >= 0.8:
            want[d, i] = share
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contained_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == pytest.approx(want)
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_boilerplate_goes_and_copied_documents_stay(spark):
    texts = _texts(60, 7)
    notice = "Printed on page {} of the daily paper"
    rows = [(i, f"{t}\n{notice.format(i)}\n{t[::-1]}") for i, t in enumerate(texts[:30])]
    copies = "first line of a much copied document\nsecond line of a much copied document"
    rows += [(100 + i, copies) for i in range(50)]
    found = {r.doc_id: r for r in line_templates.drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].text == f"{texts[i]}\n{texts[i][::-1]}" and found[i].n_removed == 1 for i in range(30))
    assert all(found[100 + i].text == copies for i in range(50))


def test_boilerplate_goes_however_often_one_document_is_copied(spark):
    texts = _texts(40, 11)
    notice = "Printed on page {} of the daily paper"
    rows = [(i, f"{t}\n{notice.format(i)}\n{t[::-1]}") for i, t in enumerate(texts[:20])]
    rows += [(100 + i, rows[0][1]) for i in range(300)]
    log = "\n".join(notice.format(i) for i in range(9))
    rows += [(500 + i, f"{t}\n{log}") for i, t in enumerate(texts[20:])]
    found = line_templates.drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all("daily paper" not in r.text and r.n_removed == (9 if r.doc_id >= 500 else 1) for r in found)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizer(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = encoding.WordEncoder(encoding.tokenizer_path(name), max_words=40, slice_bytes=300)
    texts = [*_texts(50, 8), "", None, " ", "  a", "a  b", "a \n b ", "x\n ", "\x01 b", "don't", "a  b", "tail ", "e ́x", "<|endoftext|>"]
    want = [e.ids for e in encoder._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == want


def test_packed_pieces_fit_without_gaps(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = encoding.tokenizer_path("word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(_texts(300, 9, 900))), "doc_id long, text string").repartition(5)
    layout = packing.pack_documents(docs, path, end_id=2, capacity=512)
    pieces = packing.token_pieces(docs, layout, path, end_id=2).join(layout, ["doc_id", "start", "length", "sequence_id", "offset"]).collect()
    assert len(pieces) == layout.count()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in pieces)
    ends, starts = {}, {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == starts.get(r.doc_id, 0)
        starts[r.doc_id] = r.start + r.length
    assert max(ends.values()) <= 512
    assert sum(ends.values()) / (512 * len(ends)) > 0.97


def test_elias_fano_round_trip():
    for values in ([0], [5, 5, 9, 100_000], np.cumsum(np.random.default_rng(1).integers(1, 900, 3000))):
        values = np.asarray(values, np.int64)
        code = token_files.EliasFano.encode(values)
        assert code.values(len(values)).tolist() == values.tolist()
        assert all(code.select(i) == values[i] for i in range(0, len(values), 7))


def test_stem_automaton_allows_one_edit():
    stems = ["idiot", "scum", "worthless"]
    automaton = toxicity.StemAutomaton(stems)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    for word in ["idiot", "idiots", "idoit", "idot", "id1ot", "iidiot", "scum", "scam", "worthles", "wortless", "worth", "kind", "i"]:
        costs = [edits(s, word[:n]) for s in stems for n in range(len(word) + 1) if word[:1] == s[0] and (len(s) > 4 or word.startswith(s))]
        best = min(costs, default=9)
        assert automaton.match(word) == (best if best <= 1 else -1), word


def test_held_out_toxicity_and_misspelling():
    clean = _texts(300, 10)
    toxic = [t + f" you {w} " + t[:20] for t, w in zip(_texts(120, 11), itertools.cycle(["idiot", "moron", "pathetic"]))]
    model = toxicity.fit_toxicity_model(toxic[:90], clean[:200])
    assert {"idiot", "moron", "pathetic"} <= set(model.stems)
    assert np.mean([model.score(t) >= 0.5 for t in toxic[90:]]) > 0.9
    assert np.mean([model.score(t) < 0.5 for t in clean[200:]]) > 0.9


def test_main_text_without_article_markup():
    page = """<body><div class=menu><a>One</a> <a>Two</a></div><h2>Title</h2>
    <p>First &amp; long paragraph with enough words to count as text of an article.<p>Short.
    <div class="advert-box">Buy this now, buy this now, buy this now, buy this now!</div>
    <p>Last paragraph, <b>which</b> is long as well\n and ends the article in earnest.
    <div id="comments"><p>A reader says something long about the article, as readers do.</div><footer>Contact</footer>"""
    assert main_text.main_text(page).split("\n\n") == [
        "Title",
        "First & long paragraph with enough words to count as text of an article.",
        "Short.",
        "Last paragraph, which is long as well and ends the article in earnest.",
    ]


def test_linked_to_names_the_smallest():
    i, j = np.array([4, 3, 6]), np.array([3, 1, 7])
    assert buckets.linked_to(i, j, 8).tolist() == [0, 1, 2, 1, 1, 5, 6, 6]


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "comments-open"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_within_a_wrapper_named_after_furniture(name, element):
    text = "A paragraph of the article that goes on for quite a while, with one more clause. " * 3
    page = (
        f'<body><div class="{name}"><{element}><p>{text}</p></{element}><div class="comments"><p>{text * 9}</p></div></div>'
        '<div class="site-footer"><p>Imprint and contact</p></div></body>'
    )
    assert main_text.main_text(page) == text.strip()


def test_main_text_keeps_short_ends_of_an_article():
    text = "A paragraph of the article that goes on for quite a while, with one more clause."
    aside = "<aside>Buy now</aside>"
    page = f"<article><h1>News</h1>{aside * 3}<p>{text}</p>{aside}<p>The end.</p></article><p>{text}</p>"
    assert main_text.main_text(page) == f"News\n\n{text}\n\nThe end."


def test_short_lines_and_further_templates_of_a_leaf(spark):
    texts = _texts(70, 12)
    first, second = "This page was last edited on {} May by {}", "This page was viewed {} times since launch by {}"
    rows = [(i, f"{t}\nAll rights reserved.\n\n{first.format(i, t.split()[0])}\n{t[::-1]}") for i, t in enumerate(texts[:40])]
    rows += [(i, f"{t}\n{second.format(i, t.split()[0])}\n{t[::-1]}\n{i}") for i, t in enumerate(texts[40:60], 40)]
    rows += [(100 + i, f"{texts[60]}\nOnly here.\n{texts[61]}") for i in range(50)]
    found = {r.doc_id: r for r in line_templates.drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].text == f"{t}\n\n{t[::-1]}" for i, t in enumerate(texts[:40]))
    assert all(found[i].text == f"{t}\n{t[::-1]}\n{i}" for i, t in enumerate(texts[40:60], 40))
    assert all(found[100 + i].n_removed == 0 for i in range(50))


LONG = "A paragraph of the article that goes on for quite a while, with one more clause."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (f"<article><p>{LONG}</p><p class=search>How people search.</p></article>", [LONG, "How people search."]),
        (f"<article><p>{LONG}</p></article><div class=ad>Buy</div><article><p>Part two. {LONG}</p></article>", [LONG, f"Part two. {LONG}"]),
        (f"<main><h1>Headline</h1><article><p>{LONG}</p></article></main><p>Imprint of the site, at some length, with an address and more.</p>", ["Headline", LONG]),
        (f"<div><p>{LONG}</p><ul>{'<li><a href=x>See this</a></li>' * 5}</ul><p>That is all.</p></div><footer>Contact.</footer>", [LONG, *["See this"] * 5, "That is all."]),
        (f"<article><p>{LONG}</p></article>{'<article><a href=x>Other news</a></article>' * 3}", [LONG]),
        (f"<div class=menu><a>One</a></div><div id=text>{LONG}<br>Next line</div>", [f"{LONG} Next line"]),
    ],
)
def test_main_text_drops_nothing_else(page, expected):
    # Page templates made up for the test.
    assert main_text.main_text(f"<html><body>{page}</body></html>") == "\n\n".join(expected)


@pytest.mark.parametrize("part", ["<a title=\"x'", "<script>", "<!", "<div>", "<div></p>", "<span class=ad><div></span>", "<div class=has-sidebar>", "<", "<p>x", "<!--"])
def test_broken_markup_takes_linear_time(part):
    started = time.process_time()
    main_text.main_text(f"<p>{LONG}</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - started < 6
