"""Operators on single texts and pages, compared with libraries and round trips."""

import io
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillstream.llm import html_text, pieces, token_counts, warc

ODD_TEXTS = ["", " ", "don't 'll 're  stop\n\n now ", "a\x1cb\x85c\xa0 d", "漢字 𝕏 éè 12²", "x" * 300,
             "ab<|endoftext|> cd", "<|endof", "the quick brown fox, " * 40]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "made up") for i, t in enumerate([*ODD_TEXTS, None, ODD_TEXTS[2]])]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_every_prefix_has_the_librarys_count():
    library = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    counter = token_counts.PrefixCounter(folder("byte_bpe_50k.json"))
    for text in ODD_TEXTS:
        want = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]
        assert token_counts.prefix_counts(counter.steps(text)).tolist() == want


def test_token_counts_of_odd_rows(texts):
    library = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    found = token_counts.count_tokens(texts, folder("byte_bpe_50k.json"), limit=20, keep_steps=True)
    for row, text in zip(found.orderBy("doc_id").collect(), [*ODD_TEXTS, "", ODD_TEXTS[2]], strict=True):
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode()) and row["over_limit"] == (row["n_tokens"] > 20)
        assert row["limit_chars"] == token_counts.longest_prefix(row["token_steps"], 20)
    assert token_counts.count_tokens(texts.limit(0), folder("byte_bpe_50k.json")).count() == 0


def test_pieces_decode_to_the_text(texts):
    path = folder("piece_bpe_32k.model")
    found = pieces.encode_pieces(texts, path)
    assert all(r["round_trip"] and r["n_pieces"] == len(r["pieces"]) for r in found.collect())
    back = {r["doc_id"]: r["text"] for r in pieces.decode_pieces(found, path).collect()}
    assert back == {r["doc_id"]: r["text"] or "" for r in texts.collect()}


def test_best_path_has_the_librarys_score():
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(folder("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # read the same pieces and scores as a unigram model
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    coder = pieces.PieceCoder(folder("piece_bpe_32k.model"), ranked=False)
    learnt = pieces.PieceCoder(folder("piece_bpe_32k.model"), ranked=False)
    words = ["the", "international", "weatherman,", "éclair", "of", "hest", "zzzyx", "a-b"]
    learnt.learn([" ".join(words)])
    for word in words:
        ids = np.frombuffer(coder.encode(word), np.int32).tolist()
        best = library.nbest_encode_as_ids(word, 2)[0]
        assert sum(map(library.get_score, ids)) == sum(map(library.get_score, best))
        assert coder.encode(word) == learnt.encode(word)


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Home</a></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav>
%s<div class="ad">Buy this, now!</div><form><p>Your name, please.</p></form><aside>More, to read.</aside>
<div id="comments"><p>First! I, a reader, think so.</p></div><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("wrap", ["<article>%s</article>", "<main>%s</main>", "<div class='post'>%s</div>"])
def test_main_text(wrap):
    body = "<h1>A  head</h1><p><b>One</b> &amp; two,\n three.<br>Four.<p>Fi<i>ve</i>, six and seven.<ul><li>Eight.</ul>"
    want = "A head One & two, three. Four. Five, six and seven. Eight."
    assert html_text.main_text(PAGE % (wrap % body)) == want


def test_text_beside_the_longest_part():
    long = "<p>" + "A sentence, and more of it. " * 20 + "</p>"
    body = f"""<div><h1>The headline</h1><div class="text">{long * 4}
        <p><a href="/y">A linked beginning, longer than the rest</a> of it.</p></div>
        <div class="last"><h2>At last</h2><p>A short section, too.</p></div></div>"""
    found = html_text.main_text(PAGE % body)
    assert found.startswith("The headline A sentence,")
    assert found.endswith("A linked beginning, longer than the rest of it. At last A short section, too.")


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "only text"), (4, "u", "<nav>x</nav>"), (5, "u", "<p>a<"),
            (5, "u", "<p>a<")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as n_chars")
    found = html_text.extract_text(df).orderBy("page_id").collect()
    assert [(r["text"], r["n_chars"]) for r in found[:4]] == [("", 0), ("", 0), ("only text", 9), ("", 0)]
    assert len(found) == 6 and html_text.extract_text(df.limit(0)).count() == 0


def test_archives_round_trip(spark):
    long = "éx\r\n\r\n" * 50_000
    rows = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""),
            (5, "http://e", long), (6, "http://f", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = warc.archive_folder(spark)
    found = {r["id"]: r for r in warc.read_archives(warc.write_archives(pages, out), out).collect()}
    assert len(found) == 6
    for page_id, _, html in rows:
        row, payload = found[str(page_id)], (html or "").encode()
        assert row["payload_bytes"] == len(payload) and row["payload_digest"] == warc.digest(payload)
        assert row["payload"] == (payload if row["record_type"] == "response" else b"")
    assert {i: r["refers_to"] for i, r in found.items() if r["refers_to"]} == {"1": "6", "2": "6", "3": "4"}
    out = warc.archive_folder(spark)
    assert warc.read_archives(warc.write_archives(pages.limit(0), out), out).count() == 0


def test_broken_archives_are_refused():
    record = warc.format_record("1", "u", b"payload", None, "2025-01-01T00:00:00Z")
    assert [p for _, _, p in warc.read_records(io.BytesIO(record * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(record[:-12])))
