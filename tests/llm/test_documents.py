"""Quality, language, near duplicates, personal data and page texts on small made-up rows."""

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import language, main_text, near_duplicates, private_data, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sets(text, width):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    whole = {tuple(found)} if found else set()
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} or whole


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, width, percent):
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", " ", "one two", "One  two", "one two three"]
    # A chain whose ends are not alike, many copies of one text, and boilerplate that many texts share.
    texts += [" ".join(base[:i] + ["x"] * 3 + base[i:]) for i in range(0, 120, 5)]
    texts += [" ".join(base[3 * i : 3 * i + 60]) for i in range(20)] + ["the same text again and again"] * 30
    texts += [" ".join(base[:20] + [f"own{i}-{k}" for k in range(8)]) for i in range(40)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, "one two", 1), (None, "one two", 1)]
    found = near_duplicates.group(spark.createDataFrame(rows, "doc_id long, text string, n long"), near_duplicates.Rule(width, percent))
    own, parent = [sets(t, width) for _, t, _ in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(own):
        for j, b in enumerate(own[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), 10**9), 10**9 if doc_id is None else doc_id)
    expected = Counter((r[0], len(own[i]), least[root(i)]) for i, r in enumerate(rows))
    assert Counter(tuple(r) for r in found.collect()) == expected


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.group(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_quality_counts_equal_plain_loops_and_the_classifier_learns(spark):
    good = "the cat sat near a door and {} looked over some quiet garden walls before it slept for hours on end {}"
    bad = "buy### now$$$ best%%% {} price*** click&&& here### win$$$ cash*** {} free### offer%%% deal$$$ hot*** sale&&& top%%% pick### wow$$$ yes*** go&&& up### x"
    rows = [(i, (bad if i % 3 == 0 else good).format(f"a{i}", f"b{i}")) for i in range(300)]
    odd = [(900, None), (901, ""), (902, "x y\nx y\n\n \nx y"), (903, "1 2 3 4 5 6 7 8 9 " * 2 + "é # end"), (904, "a b c d e f g h " * 5)]
    documents = spark.createDataFrame([(*r, "old") for r in rows + odd], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(150)] + [(5, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score(documents, quality.train(documents, labels)).collect()}
    assert all(found[i].kept == (i % 3 != 0) for i in range(150, 300))
    for doc_id, text in rows[:5] + odd:
        listed, windows, lines = WORD.findall(text or ""), {}, Counter()
        for i in range(len(listed) - 7):
            windows.setdefault(tuple(listed[i : i + 8]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines.update(x for x in (text or "").split("\n") if WORD.search(x))
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(listed), sum(map(len, listed)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), sum(n - 1 for n in lines.values()))
        assert r.base_failed == (len(listed) < 20 or 100 * len(repeated) > 30 * len(listed))


def test_quality_depends_on_the_text_alone(spark):
    rows = [(i, "word " * (i % 9) + f"end{i}"[: i % 7]) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.train(documents, spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int"))
    found = [{r.doc_id: r.quality for r in quality.score(documents.repartition(n), model).collect()} for n in (1, 37)]
    assert found[0] == found[1] and len(set(found[0].values())) > 50


def test_quality_without_labels_keeps_what_passes_the_counts(spark):
    documents = spark.createDataFrame([(1, " ".join(map(str, range(30))))], "doc_id long, text string")
    model = quality.train(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.kept for r in quality.score(documents, model).collect()] == [True]


def test_language_joins_text_declaration_and_host(spark):
    said = {"en": "the house and the garden with this old wall {}", "de": "das haus und der garten mit einer alten mauer {}"}
    rows = [(i, said["en" if i % 2 else "de"].format(i), "en-GB" if i % 2 else "de", f"h{i % 2}.example.{'com' if i % 2 else 'de'}") for i in range(80)]
    odd = [
        (100, said["de"].format("x"), "en", None),  # a wrong declaration
        (101, "ok", None, "h0.example.de"),  # hardly any text: the host decides
        (102, None, "en", "h1.example.com"),
        (103, "", None, None),
        (104, "жзийк " * 30, None, None),  # letters that no known language uses
    ]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in language.identify(documents, language.train(documents.where("doc_id < 80"))).collect()}
    assert all(found[i].language == ("en" if i % 2 else "de") and found[i].recognised for i in range(80))
    assert [found[i].language for i in range(100, 105)] == ["de", "de", "und", "und", "und"]
    assert not any(found[i].recognised for i in (102, 103, 104))


def test_language_keeps_columns_whatever_their_names(spark):
    rows = [(i, f"The house of number {i} stands by the river", "en", "a.org", "x", i, None) for i in range(20)]
    columns = ["doc_id", "text", "lang", "source", "_prior", "_HOST", "_said"]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _prior string, _HOST long, _said string")
    found = language.identify(documents, language.train(documents))
    assert found.columns == [*columns, "language", "probability", "recognised"]
    assert sorted(tuple(r)[:8] for r in found.collect()) == [(*row, "en") for row in rows]


def test_training_texts_are_those_with_the_smallest_hashes(spark):
    texts = [f"made up text {i} {chr(97 + i % 26) * 9}" for i in range(600)]
    documents = spark.createDataFrame([(t, "en") for t in texts * 2], "text string, lang string").repartition(7)
    least = documents.select("text", "lang").distinct().orderBy(F.xxhash64("text")).limit(40)
    assert np.array_equal(language.train(documents, rows=40).runs, language.train(least).runs)


def test_every_declared_language_can_be_found(spark):
    codes = [a + b for a in "abcdefghijk" for b in "lmnopqrstuv"]
    rows = [(f"{code}{code[::-1]} {code * 3} " * 20 + str(i), code) for code in codes for i in range(2)]
    documents = spark.createDataFrame(rows, "text string, lang string").withColumn("source", F.lit("h.example.com"))
    found = language.identify(documents, language.train(documents)).collect()
    assert len(found) == 242 and all(r.language == r.lang and r.recognised for r in found)


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_private_data_spans_and_redaction(spark):
    # All made up for this test.
    texts = ["a@b@c.org", "1.2.3.4.5.6.7.8 999.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +1 (555) 010-0199 or +1",
             "IBAN GB82 WEST 1234 5698 7654 32", "ssn 078-05-1120", "part 078-05-1120", "password=cc7a6ea53eaeb8104f", None, "", "é " * 9 + "x@y.zz"]
    checks = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 16 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and private_data.luhn(d),
        "phone": lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15,
    }
    rows = private_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), redact=True).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        base = [(k, *m.span()) for k, p in BASE.items() for m in re.finditer(p, text or "") if checks[k](m[0])]
        assert [tuple(s)[:3] for s in row.spans if s.kind in BASE] == base
    assert [r.text for r in rows[4:8]] == ["IBAN [IBAN]", "ssn [ID_NUMBER]", "part 078-05-1120", "password=[SECRET]"]
    assert rows[2].text == "card [CARD], not 4111 1111 1111 1112" and rows[8].text is None


def test_a_named_secret_needs_no_digit():
    text = "password: correct-horse-battery"  # made up for this test
    assert private_data.redacted(text, private_data.spans(text)) == "password: [SECRET]"


def test_an_iban_ends_where_its_country_says():
    # Sample numbers; DE00 has a wrong checksum, and ZZ is no country.
    text = "DE89370400440532013000 BIC X, DE89 3704 0044 0532 0130 00 EUR 100 GB82 WEST 1234 5698 7654 32 DE00 3704 0044 0532 0130 00 NO93 8601 1117 947 OK"
    expected = "[IBAN] BIC X, [IBAN] EUR 100 [IBAN] DE00 3704 0044 0532 0130 00 [IBAN] OK"
    assert private_data.redacted(text, private_data.spans(text)) == expected
    unlisted = "ZZ%02d 1234 5678 9012 345" % next(n for n in range(2, 99) if private_data.mod_97(f"ZZ{n:02d}123456789012345"))
    assert list(private_data.ibans(f"{unlisted} EUR")) == [(0, len(unlisted))]


PAGE = (
    "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Menu</a></ul></nav>"
    "<div class='ad'>Buy</div>%s<div id='comments'><p>Nice text, I agree with all of it</p></div><footer>End</footer></body></html>"
)


def test_main_text_leaves_out_all_around_the_article(spark):
    article = "<article><h1>A &amp; B</h1><p>One  <b>bo</b>ld\nline<br>two<p>Last &lt;p&gt;<form>Name</form></article>"
    plain = "<div><p>A first long line of the story.</p><p>A second long line of the story.</p></div>"
    pages = [(1, PAGE % article), (2, PAGE % plain), (3, None), (4, ""), (5, "just text"), (6, "<article>open <b>end")]
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, html string")).orderBy("page_id").collect()
    stories = "A first long line of the story. A second long line of the story."
    assert [r.text for r in found] == ["A & B One bold line two Last <p>", stories, "", "", "just text", "open end"]


def test_main_text_keeps_short_lines_beside_long_ones():
    short, long = [f"{i:02} {'word ' * 18}end." for i in range(20)], "long " * 600 + "end."
    story = ["Title", *short[:10], long, *short[10:], "Eggs", "Milk"]
    blocks = [f"<p>{line}</p>" for line in story[:-1]] + ["<p><a href='/milk'><b>Mi</b><i>l</i><b>k</b></a></p>"]
    menu = "<div><ul>" + "<li><a href='/'>Go</a></li>" * 9 + "</ul></div><p><a href='/'>Up</a> | <a href='/'>On</a> | <a href='/'>Off</a></p>"
    for page in ("".join(blocks), f"<div>{''.join(blocks[:11])}</div><div>{''.join(blocks[11:])}</div>"):
        assert main_text.main_text(PAGE % (menu + page)) == " ".join(story)
    two = f"<article><p>{long}</p></article><article><p>Short.</p><p>News.</p></article>"
    assert main_text.main_text(PAGE % two) == f"{long} Short. News."


def test_main_text_survives_names_and_open_tags():
    story = "<p>A long line of the story, long enough to be one.</p>" * 3
    told = " ".join(["A long line of the story, long enough to be one."] * 3)
    assert main_text.main_text(f'<div class="has-sidebar"><article>{story}</article></div>') == told
    assert main_text.main_text(f'<div class="sidebar"><article>{story}</article></div>') == told
    assert main_text.main_text(f'<html class="js cookies"><body>{story}') == told
    assert main_text.main_text(f'<p class="notice">We keep logs{story}') == told
    assert main_text.main_text(f'<ul><li class="ad">Buy<li>{story}</ul>') == told
    assert main_text.main_text('<p>See <a class="related" href="/x">the other page</a> too.') == "See the other page too."
    assert main_text.main_text('<p class="share-price">It rose to 12.') == "It rose to 12."


def test_regions_with_little_text_are_left_out():
    lines = [f"Line {i} of a story whose lines are all rather long, as stories have them." for i in range(9)]
    poor = "<div>" + "<p><i>a</i><b>b</b></p>" * 9 + "</div>"
    page = f"{poor}<div><h1>Title</h1>{''.join(f'<p>{x}</p>' for x in lines)}<ul><li>Eggs</ul></div>{poor}"
    assert main_text.main_text(page) == " ".join(["Title", *lines, "Eggs"])


def test_time_grows_with_the_page_only():
    start = time.process_time()
    for page in ("<p>x</b>" * 50_000, "<div>x</b>" * 50_000, "<div>x</p>" * 50_000, "<ul><li>x" * 50_000, "<table><td>x" * 50_000):
        assert main_text.main_text(page).startswith("x x")
    assert time.process_time() - start < 30
