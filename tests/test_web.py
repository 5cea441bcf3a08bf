from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.functions.text import decode_entities
from tidepool.operators import contacts as ct
from tidepool.streaming import result_pages as S


# Made-up page: a decoy table in a script and comment, a nav table, a
# header row, an overtime game, a postponed game and an unknown venue.
PAGE = """<html><head><script>var s = '<table cellpadding="5" cellspacing="0"><tr><td>x</td></tr></table>';</script></head>
<body><!-- <table cellpadding="5" cellspacing="0"><tr><td>y</td></tr></table> -->
<table class="nav"><tr><td>Home</td></tr></table>
<table cellspacing="0" cellpadding="5">
<tr><th>Season</th><th>Date</th><th>Venue</th><th>Result</th></tr>
<tr><td>1995-96 season:</td><td>Fri Oct 12 1979</td><td>at Abc</td><td><a href="/t?1">Alpha &amp; Co</a> 110, <a>Beta</a> 108&nbsp;(2OT)</td></tr>
<tr><td>1995-96 season:</td><td>Sat Oct 13 1979</td><td>at Bet</td><td>Alpha &amp; Co 99, Beta 101 (OT)</td></tr>
<tr><td>1995-96 season:</td><td>Sun Oct 14 1979</td><td>at Abc</td><td>Alpha &amp; Co postponed</td></tr>
<tr><td>1995-96 season:</td><td>Mon Oct 15 1979</td><td>at Zzz</td><td>Alpha &amp; Co 90, Beta 90</td></tr>
</table></body></html>"""


def test_gateway_status_order(spark):
    # Made-up contacts and carriers covering every status.
    carriers = spark.createDataFrame(
        [("Acme", "@sms.acme.test", None, ' "x.acme.test', "f", 0), ("ACME ", "other.test", "m.test", None, "f", 1)],
        "provider string, sms string, mms string, other string, _file string, _row long",
    )
    contacts = spark.createDataFrame(
        [(1, "(555)010-0199", " acme", "SMS"), (2, "555 010 0199", "acme", "sms"), (3, "5550100199", "acme", "fax"),
         (4, "5550100199", "nobody", "sms"), (5, "5550100199", "acme", "mms"), (6, "+1-555-010-019", "acme", "other"),
         (7, None, None, None)],
        "id long, phone_num string, carrier string, msgtype string",
    )
    got = {r["id"]: (r["status"], r["address"]) for r in ct.resolve_gateways(contacts, ct.gateway_table(carriers)).collect()}
    assert got[1] == ("ok", "5550100199@sms.acme.test")
    assert got[2][0] == "invalid_number" and got[3][0] == "unknown_kind"
    assert got[4][0] == "unknown_carrier" and got[5][0] == "no_gateway"
    assert got[6] == ("ok", "1555010019@x.acme.test")
    assert got[7] == ("invalid_number", None)


def test_a_comment_sign_inside_a_script_hides_nothing_after_it(spark):
    from pyspark.sql import functions as F

    from tidepool.functions.text import without_inert_markup

    html = "<script>a = '<!--'</script><table>kept</table><!-- <script> --><b>too</b><style>x</style>"
    rows = spark.createDataFrame([(html,)], "html string").select(without_inert_markup(F.col("html"))).collect()
    assert rows[0][0] == "<table>kept</table><b>too</b>"


def test_character_references_are_decoded_once(spark):
    cases = {
        "caf&eacute; &#8217;n&#x27; &amp;nbsp; a&nbsp;b": "caf\u00e9 \u2019n' &nbsp; a\u00a0b",
        "&#x1F600;&#55296;&nosuch; AT&T &": "\U0001f600&#55296;&nosuch; AT&T &",
        "plain": "plain", "": "", None: None,
    }
    rows = spark.createDataFrame([(x,) for x in cases], "html string")
    got = {r[0]: r[1] for r in rows.select("html", decode_entities(F.col("html"))).collect()}
    assert got == cases
