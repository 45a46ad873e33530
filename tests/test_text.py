from webloom.operators import counts as c
from webloom.sources.corpus import scan_lines


def lines_of(spark, html):
    corpus = spark.createDataFrame([("p", html)], "name string, html string")
    return [r["line"] for r in scan_lines(corpus).orderBy("line_no").collect()]


def test_line_splitting_rules(spark):
    assert lines_of(spark, "a\r\nb\rc\n\nd\n") == ["a", "b\rc", "", "d"]
    assert lines_of(spark, "") == []
    assert lines_of(spark, "x\r\r\n") == ["x\r"]


def test_tokens_and_bigrams(spark):
    lines = spark.createDataFrame([("p", 1, "<p>Für a_b</p>"), ("p", 2, "one"), ("p", 3, "")],
                                  "name string, line_no int, line string")
    tokens = c.tokenize(lines)
    words = {r["line_no"]: r["words"] for r in tokens.collect()}
    assert words == {1: ["p", "für", "a_b", "p"], 2: ["one"], 3: []}
    pairs = [r["bigram"] for r in c.bigrams(tokens).orderBy("line_no", "position").collect()]
    assert pairs == ["p für", "für a_b", "a_b p"]


def test_word_boundaries(spark):
    # Combining marks and the undertie split words; superscript two is a number.
    line = "e\u0301te x\u00b2 a\u203fb \u03a3\u0391\u03a3"
    lines = spark.createDataFrame([("p", 1, line)], "name string, line_no int, line string")
    assert c.tokenize(lines).first()["words"] == ["e", "te", "x\u00b2", "a", "b", "\u03c3\u03b1\u03c3"]


def test_counts_by_target_and_source(spark):
    lines = spark.createDataFrame([("p", 1, '<a href="x"> <a href="x">'), ("q", 1, '<a href="x">')],
                                  "name string, line_no int, line string")
    assert [tuple(r) for r in c.top_incoming_links(lines).collect()] == [(1, "x", 3)]
    assert [tuple(r) for r in c.top_outgoing_links(lines, by="source").orderBy("rank").collect()] == [(1, "p", 2), (2, "q", 1)]


def test_top_k_ties_break_by_key(spark):
    lines = spark.createDataFrame([("p", 1, '<a href="b"><a href="a"><a href="c"><a href="c">')],
                                  "name string, line_no int, line string")
    rows = [tuple(r) for r in c.top_incoming_links(lines, k=2).orderBy("rank").collect()]
    assert rows == [(1, "c", 2), (2, "a", 1)]


def test_links_never_span_lines(spark):
    lines = spark.createDataFrame([("p", 1, '<a href="x'), ("p", 2, 'y">')], "name string, line_no int, line string")
    assert c.link_target_counts(lines).count() == 0


def stripped(spark, html):
    from pyspark.sql import functions as F

    from webloom.functions import strip_markup

    df = spark.createDataFrame([(html,)], "html string")
    return df.select(strip_markup(F.col("html")).alias("t")).first()["t"]


def test_markup_becomes_spaces(spark):
    assert stripped(spark, "<p>a&amp;b</p>") == " a b "
    assert stripped(spark, "x<!-- c\n-->y") == "x y"
    assert stripped(spark, "a<SCRIPT type=x>if (a<b) {}</script >b") == "a b"
    assert stripped(spark, "a<style>p{}</STYLE>b<scripts>c") == "a b c"
    assert stripped(spark, "a&#233;b&#x41;c&nbsp;d & e;") == "a b c d & e;"
    assert stripped(spark, "a<a\nhref='x'>b\nc") == "a b\nc"
    # Unclosed comment or script block: the rest of the page is markup.
    assert stripped(spark, "a<!-- b\nc") == "a "
    assert stripped(spark, "a<script>b\nc") == "a "
    assert stripped(spark, "a < b > c") == "a   c"
    assert stripped(spark, None) is None


def test_markup_free_bigrams_stay_within_lines(spark):
    from pyspark.sql import functions as F

    from webloom.functions import strip_markup

    corpus = spark.createDataFrame([("p", "<p>Red fox</p>\n<b>jumps</b> high<!-- not\ncounted -->\n"),
                                    ("q", "<i>red</i> FOX &amp; red fox")], "name string, html string")
    lines = scan_lines(corpus.select("name", strip_markup(F.col("html")).alias("html")))
    top = [(r["bigram"], r["n"]) for r in c.top_bigrams(c.tokenize(lines)).collect()]
    assert top == [("red fox", 3), ("fox red", 1), ("jumps high", 1)]
