import random
import time

from quarry.llm.html_text import MARKUP, page_text


def test_quotes_count_only_after_the_equals_sign():
    assert page_text("<a title=it's>Hello</a> I don't <b>know</b>")[1] == "Hello I don't know"
    assert page_text('<p class="a"">First<p a = "x>y" b=\'"\'>Second<p ="z>Third</p x="y">4 < 5')[1] == "First\n\nSecond\n\nThird\n\n4 < 5"


def plain_tag(html, i):
    """Where the tag that begins at ``i`` ends, read character by character as browsers do."""
    blanks, state, n = " \t\n\r\f", "name", len(html)
    i += 2 if html[i + 1] == "/" else 1
    while i < n:
        c = html[i]
        if state in ('"', "'"):
            state = "before" if c == state else state
        elif state == "value" and c in "\"'":
            state = c
        elif c == ">":
            return i + 1
        elif state == "name":  # of the tag
            state = "before" if c in blanks + "/" else state
        elif state == "before":
            state = "before" if c in blanks + "/" else "attribute"
        elif state in ("attribute", "after"):
            if c == "=":
                state = "value"
            elif c == "/":
                state = "before"
            else:
                state = "after" if c in blanks else "attribute"
        elif state == "value":
            state = "value" if c in blanks else "unquoted"
        elif c in blanks:  # after a value without quotes
            state = "before"
        i += 1
    return n


def test_tags_end_where_a_plain_reader_ends_them():
    rng = random.Random(7)
    for _ in range(20_000):
        html = rng.choice(["<a", "</b", "<i "]) + "".join(rng.choice("a/ =\"'>\n<") for _ in range(rng.randrange(14)))
        assert MARKUP.match(html).end() == plain_tag(html, 0), html


def test_broken_pages_take_no_longer():
    """Made-up pages of about 1 MB: open tags, open quotes, deep nesting."""
    for part in ("<i x ", "<i x=\"' ", "<i>a", "<div>a ", "<ul><li>a", "<table><tr><td>a", "<p><b>", "<!-", "<a b='c\">", "</i ", "<td rowspan=9 colspan=9>a"):
        begin = time.process_time()
        page_text('<p title="' + part * (1_000_000 // len(part)))
        page_text(part * (1_000_000 // len(part)))
        assert time.process_time() - begin < 20, part


def test_spans_keep_cells_under_their_columns():
    table = ("<table><tr><th rowspan=2>Fruit<th colspan='2'>Price in euros<th>Shop<tr><td>small<td>large<td>North"
             "<tr><td>Pear<td>1<td>2<td>South<tr><td colspan=3>none<td>East</table>")
    assert page_text(table)[1].split("\n") == ["Fruit  Price in euros  Shop", "       small  large    North".replace("large    ", "large  "),
                                              "Pear   1      2      South", "none                 East"]
