import html as htmlmod
import re
from html.parser import HTMLParser

import pytest
from quayside.operators import messages


class _Tables(HTMLParser):
    """Brute-force reader: cells of the first table holding a class, for checking the regex extraction."""

    def __init__(self, css):
        super().__init__(convert_charrefs=True)
        self.css, self.depth, self.done, self.rows = css, 0, False, []
        self.cell = None
        self.href = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table" and not self.done and self.depth == 0 and self.css in (a.get("class") or "").split():
            self.depth = 1
        elif self.depth and tag == "tr":
            self._close_cell()
            self.rows.append([])
        elif self.depth and tag in ("td", "th"):
            self._close_cell()
            self.cell, self.kind, self.href = [], tag, None
        elif self.depth and tag == "a" and self.cell is not None and self.href is None:
            self.href = a.get("href")

    def _close_cell(self):
        if self.cell is not None and self.rows:
            self.rows[-1].append((self.kind, "".join(self.cell).strip(), self.href))
        self.cell = None

    def handle_endtag(self, tag):
        if self.depth and tag in ("td", "th"):
            self._close_cell()
        if self.depth and tag == "table":
            self._close_cell()
            self.depth, self.done = 0, True

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data.replace("\xa0", " "))


def brute_cells(pages, css):
    out = set()
    for p in pages:
        if p.http_status != 200:
            continue
        t = _Tables(css)
        t.feed(p.html)
        t._close_cell()
        data = [r for r in t.rows if any(k == "td" for k, _, _ in r)]
        for i, r in enumerate(data, start=1):
            tds = [c for c in r if c[0] == "td"]
            for j, (_, txt, href) in enumerate(tds, start=1):
                out.add((p.page_id, i, j, txt, href or None))
    return out


def test_messages(spark):
    # Made-up settlement messages with CRLF, a lower-case mnemonic and five address lines.
    body1 = ":16R:GENL\r\n:20C::SEME//REF123\r\n:20C:B\r\n:23G:newm\r\n:50H:/ACC1\r\nA\r\nB\r\nC\r\nD\r\nE\r\n:95P::SELL//ABCDEFGH\r\n:16S:GENL"
    body2 = ":16R:GENL\n:20C:A\n:95P::SELL//ABCDEFG\n"
    df = spark.createDataFrame([(1, body1), (2, body2)], "msg_id bigint, body string")
    tags = {(r.msg_id, r.line_no): (r.tag, r.mnemonic) for r in messages.tags(df).collect()}
    assert tags[(1, 1)] == ("16R", "GENL") and (1, 4) not in tags
    refs = {r.msg_id: (r.seme_ref, r.option) for r in messages.references(df).collect()}
    assert refs == {1: ("REF123", "B"), 2: (None, "A")}
    parties = {r.msg_id: r for r in messages.parties(df).collect()}
    p1, p2 = parties[1], parties[2]
    assert p1.account == "ACC1" and p1.address == ["A", "B", "C", "D"] and p1.too_many_lines
    assert p1.bank_code_ok and not p2.bank_code_ok and p2.account is None
