"""Language, quality, licences and page text on built rows.

All texts and pages are made up for the tests.
"""

import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.llm import cotraining, html_text, language_id, licences, quality_rules

WORDS = {
    "en": "the house and that garden was with this river from those hills for winter morning light".split(),
    "de": "das haus und der garten ist mit dem fluss von den bergen nicht winter morgen licht".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, lang="en", n=80):
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS[lang], k=n)) + "."


def test_languages_are_told_apart_on_held_out_texts(spark):
    rows = [(i, prose(i, "en" if i % 2 else "de", 12), "en" if i % 2 else "de") for i in range(120)]
    rows += [(200, None, "en"), (201, "123 --- 456", "de"), (202, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 60"))
    found = {row.doc_id: row for row in language_id.predict(docs, model).collect()}
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") for i in range(120))
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (200, 201, 202))
    assert language_id.keep_identified(docs.withColumn("lang_pred", F.lit(1))).count() == 120
    assert language_id.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 120


def test_sequences_do_not_depend_on_how_a_text_is_read(monkeypatch):
    text = prose(5, n=200)
    whole = language_id.grams(text)
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", 50)
    assert (language_id.grams(text) == whole).mean() > 0.999


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    uses = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if uses[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark):
    odd = [None, "", " \n\t ", "a", "a b", "x y z x y z x", "one\ntwo\none\n \n ", "é ü # $ |\x1c b", "again " * 70]
    shouting = [prose(i).upper().replace(" ", "!! ") for i in range(3)]
    docs = spark.createDataFrame(list(enumerate([*odd, *shouting, *map(prose, range(60))])), "doc_id long, text string")
    texts = {row.doc_id: row.text for row in docs.collect()}
    for row in quality_rules.judge(docs).collect():
        assert tuple(row)[1:6] == counts(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        assert row.kept == (row.doc_id >= len(odd) + len(shouting)) or row.base_failed
    assert quality_rules.judge(docs.where("false")).count() == 0


def test_word_lists_are_compared_to_prose(spark):
    rng = random.Random(8)
    keywords = [" ".join("".join(rng.choices("bcdfgklmnoprtuv", k=6)) for _ in range(500)) for _ in range(90)]
    tables = [" | ".join(str(rng.randrange(10**6)) for _ in range(300)) for _ in range(90)]
    russian = [" ".join("".join(rng.choices("абвгдеиклмнопрст", k=6)) for _ in range(200)) for _ in range(5)]
    rows = [*keywords, *tables, *russian, *map(prose, range(60))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {row.doc_id: row for row in quality_rules.judge(docs).collect()}
    assert not any(found[i].base_failed for i in range(185))
    assert [i for i in found if found[i].kept or found[i].base_failed] == [i for i in found if i >= 180]
    assert {found[i].language for i in range(180)} == {"en"} and {found[i].language for i in range(180, 185)} == {"other"}
    assert quality_rules.judge(docs.where("doc_id < 90")).where("kept").count() == 90


def test_licences_in_other_spellings_are_found(spark):
    mit = licences.KNOWN_TEXTS["MIT"][-1]
    rows = ["Copyright (c) 2019 Some Body\n\n" + mit.upper().replace("SUBLICENSE", "sublicence"), "Prose.\nreleased under the MIT Licence", mit[:-200], None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {row.doc_id: (row.text_licence, row.licences) for row in licences.find_licences(docs).collect()}
    assert found == {0: ("MIT", ["MIT"]), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_views_teach_each_other_to_score_quality(spark):
    rows = [(i, prose(i) if i % 3 else prose(i).replace(" ", "### "), "en", f"s{i % 4}", 400 if i % 5 else None) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int")
    found = {row.doc_id: row for row in cotraining.score_quality(docs, cotraining.train(docs, labels)).collect()}
    assert len(found) == 301 and sum(found[i].kept == (i % 3 > 0) for i in range(90, 300)) > 200
    assert cotraining.train(docs, labels.where("false")) is None
    assert cotraining.score_quality(docs, None).where("kept").count() == 301


def test_rare_bad_labels_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(cotraining, "LABELLED_OF_A_KIND", 20)
    rows = [(i, prose(i) if i % 50 else prose(i).replace(" ", "### "), "en", "s", 400) for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 50 > 0)) for i in range(600)], "doc_id long, quality int")
    found = cotraining.score_quality(docs, cotraining.train(docs, labels)).where("doc_id >= 600").collect()
    assert sum(row.kept == (row.doc_id % 50 > 0) for row in found) > 390


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We store cookies.</div><div class="content post-%d"><h1>Title &amp; more</h1><p>First  <b>bold</b>
text of some length that goes on and on.<br><p>Second &lt;part&gt; with caf&eacute;.<script>var p = "<p>no</p>";</script>
<form><label>Mail</label></form><ul><li>One<li>Two</ul></div><div class="comments"><p>A reader says a lot, more than the article itself does,
and goes on for many lines.</p></div><aside>Related</aside><footer>&copy; us</footer></body></html>"""


def test_only_the_article_of_a_page_is_kept(spark):
    pages = [(i, f"https://a.example.com/{i}", PAGE % i) for i in range(3)]
    pages += [(10, None, "plain words"), (11, "https://a.example.com/x", None), (12, "//b.example.com", "<p>cut of")]
    found = {row.page_id: row for row in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    article = "Title & more\nFirst bold text of some length that goes on and on.\nSecond <part> with café.\nOne\nTwo"
    assert [found[i].text for i in (0, 1, 2, 10, 11, 12)] == [article, article, article, "plain words", "", "cut of"]
    assert all(row.n_chars == len(row.text) for row in found.values())


def page_text(html):
    blocks = html_text.page_blocks(html)
    return html_text.main_text(blocks, (html_text.best_container(blocks) or (0, None))[1])


def test_wrappers_named_like_furniture_keep_their_article():
    long = "Text of some length that goes on" + " and on" * 10
    article, text = f"<h1>Title</h1><p>{long}.</p><p>More of it.</p>", f"Title\n{long}.\nMore of it."
    comments = "<div class=comments><p>A reader says something that is longer than the whole article, and says it twice.</p></div>"
    sidebar = "<div class=sidebar><p>About us</p></div>"
    for name in ("content has-sidebar", "no-sidebar", "post-content comments-open", "page-widget", "main-banner-content"):
        assert page_text(f'<body><div class="{name}">{article}{comments}</div>{sidebar}</body>') == text
    assert page_text(f"<body><form action=/><div class=page>{article}{comments}</div>{sidebar}</form></body>") == text
    parts = article.replace("<p>", "</div><div class='a-widget text'><p>")
    assert page_text(f"<body><div class='a-widget heading'>{parts}</div>{sidebar}</body>") == text


def test_headline_and_lead_outside_the_inner_container_are_kept():
    body = "<p>Text of some length that goes on" + " and on" * 60 + ".</p>"
    inner = f"<h1>Title</h1><p>The lead.</p><div class=content>{body}</div>"
    links = "<div><a href=/>Home</a> <a href=/b>News</a></div>"
    for page in (f"{links}<article>{inner}</article><p>About us</p>", f"{links}<main><div>{inner}</div></main><p>About us</p>", f"{links}<div class=page>{inner}</div>"):
        assert page_text(f"<body>{page}</body>") == f"Title\nThe lead.\n{body[3:-4]}"
    whole = html_text.best_container(html_text.page_blocks(f"<article>{inner}</article>"))
    assert html_text.best_container(html_text.page_blocks(f"<article><div class=content>{body}</div></article>"))[1] == whole[1]


def test_licences_within_longer_texts_are_found(spark):
    mit, bsd = licences.MIT_TERMS, licences.KNOWN_TEXTS["BSD-3-Clause"][1]
    wrapped = "/*\n * Copyright 2020 Some Body\n *\n * " + "\n * ".join(textwrap.wrap(bsd, 60)) + "\n */\nint main() {}"
    rows = [f"A readme.\n\n{mit[:90]}\n\nLicence:\n{mit}\n\nMore prose.", wrapped, "Copyright 2020 X. Licensed under the MIT License.", f"Prose. {mit[:-40]}"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {row.doc_id: (row.text_licence, row.licences) for row in licences.find_licences(docs).collect()}
    assert found == {0: (None, ["MIT"]), 1: (None, ["BSD-3-Clause"]), 2: ("MIT", ["MIT"]), 3: (None, [])}


def test_full_licence_texts_are_found(spark):
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0"}
    if not all((folder / name).exists() for name in names):
        pytest.skip("the system has no licence texts")
    texts = [(i, " ".join(part) if i % 2 else "\n".join(part)) for i, part in enumerate([(folder / name).read_text(), end] for name in names for end in ("", "Prose after it."))]
    found = {row.doc_id: (row.text_licence, row.licences) for row in licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, name in enumerate(names.values()):
        assert found[2 * i][0] == name and name in found[2 * i][1] and found[2 * i + 1][0] is None and name in found[2 * i + 1][1]


def test_comments_are_left_out_however_long_they_are():
    article = "<h1>Title</h1><p>A short article of one paragraph that says what there is to say, and no more.</p>"
    comments = "".join(f"<p>Reader {i} thinks that this could have been said in far fewer words than it was.</p>" for i in range(80))
    text = "Title\nA short article of one paragraph that says what there is to say, and no more."
    for block in (f"<div class=comments>{comments}</div>", f"<section id=disqus_thread class=disqus>{comments}</section>", f"<ol class=commentlist><li>{comments}</ol>"):
        for page in (f"<article>{article}</article>{block}", f"<div class=post>{article}</div>{block}", f"<article>{article}{block}</article>"):
            assert page_text(f"<body><div>{page}</div></body>") == text
        assert page_text(f"<body><div class=comments-page>{article}{block}</div></body>") == text


def test_article_parts_with_unlucky_names_stay():
    body = "<p>The company said on Monday that it would keep its offices open for the whole of the year.</p>"
    parts = f'<p class="byline">By A. Writer</p>{body}<p class="share-price">The price fell by three per cent.</p><p class="notice-period">Staff have a month.</p>'
    text = f"By A. Writer\n{body[3:-4]}\nThe price fell by three per cent.\nStaff have a month."
    assert page_text(f'<body><article>{parts}<p class="ad">Buy now</p></article></body>') == text


def test_a_linked_headline_outside_the_text_container_stays():
    body = "<p>One paragraph of running text that is long enough to be the article of this page.</p>" * 3
    post = f'<div class=post><h1><b><i><u><a href="/2025/title">The title</a></u></i></b></h1><div class=content>{body}</div></div>'
    links = "<div class=links><a href=/a>One</a> <a href=/b><b><i><u><s>Another long line of links</s></u></i></b></a></div>"
    text = "The title\n" + "\n".join([body[3 : body.index("</p>")]] * 3)
    assert page_text(f"<body><h1><a href=https://example.com/>Site</a></h1>{links}{post}</body>") == text


#: Short articles made up for the test.
OTHER_LANGUAGES = {
    "it": (
        'Il comune ha deciso di aprire la nuova biblioteca nel centro della città prima della fine di maggio. Secondo il sindaco, il progetto è costato meno di '
        'quanto si pensava, e i lavori sono finiti in anticipo. Nella sala grande ci sono più di cento posti, e i ragazzi che vengono dopo la scuola possono '
        'usare i computer senza pagare. Una signora che abita vicino ha detto che la strada era molto buia e che adesso è più sicura anche di sera. Il '
        'direttore spera che le persone anziane non abbiano paura di chiedere aiuto, perché chi lavora qui è pronto a spiegare tutto con calma. Il giorno di '
        'apertura ci sarà anche un piccolo concerto. '
    ),
    "nl": (
        'De gemeente heeft besloten om de nieuwe bibliotheek in het centrum van de stad voor het einde van mei te openen. Volgens de burgemeester heeft het '
        'werk minder gekost dan men dacht, en het was ook eerder klaar. In de grote zaal is plaats voor meer dan honderd mensen, en de kinderen die na school '
        'komen mogen de computers gratis gebruiken. Een vrouw die er vlakbij woont zei dat de straat vroeger erg donker was en dat zij zich nu ook in de avond '
        'veilig voelt. De directeur hoopt dat oudere mensen niet bang zijn om hulp te vragen, want wie hier werkt legt alles graag rustig uit. Op de dag van de '
        'opening is er ook een klein concert. '
    ),
    "pl": (
        'Miasto postanowiło otworzyć nową bibliotekę w centrum przed końcem maja. Według burmistrza prace kosztowały mniej, niż się spodziewano, i zakończyły '
        'się przed czasem. W dużej sali jest ponad sto miejsc, a dzieci, które przychodzą po szkole, mogą korzystać z komputerów za darmo. Kobieta, która '
        'mieszka obok, powiedziała, że ulica była kiedyś bardzo ciemna i że teraz czuje się na niej bezpiecznie także wieczorem. Dyrektor ma nadzieję, że '
        'starsi ludzie nie będą się bali prosić o pomoc, bo każdy, kto tu pracuje, chętnie i spokojnie wszystko wyjaśni. W dniu otwarcia odbędzie się też mały '
        'koncert, na który nie trzeba mieć biletu, a po nim będzie można obejrzeć całe wnętrze i zapisać się na zajęcia dla dzieci i dorosłych. '
    ),
}


def test_prose_in_languages_without_a_word_list_is_kept(spark):
    rng = random.Random(10)
    keywords = [" ".join("".join(rng.choices("bcdfgklmnoprtuv", k=rng.randint(2, 9))) for _ in range(150)) for _ in range(5)]
    french = "la maison et les jardins de la ville dans une rue pour qui des enfants par le pont".split()
    rows = [*OTHER_LANGUAGES.values(), *keywords, *map(prose, range(60)), *[" ".join(rng.choices(french, k=90)) for _ in range(60)]]
    found = {row.doc_id: row for row in quality_rules.judge(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert all(found[i].kept and found[i].word_distance > quality_rules.WORD_DISTANCE for i in range(3))
    assert not any(found[i].kept for i in range(3, 8))
