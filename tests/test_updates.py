"""Collections that score only what changed, and the deliveries that feed them."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from metrum.sources.markup import page_text
from tests.helpers import BRONZE, T0

UPLOADS = "upload_id long, received_at timestamp, batch_id string, file_name string, content_type string, body string"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def bronze(spark, *rows):
    return spark.createDataFrame([(f"b1/{name}", "b1", name, text, at(h)) for name, text, h in rows], BRONZE)


def upload(i, hours, name, text):
    return (i, at(hours), "b1", name, "text/plain", base64.b64encode(text.encode()).decode())


@pytest.mark.parametrize("html, text", [
    ("<p>The <b>c</b>at<br><p>sat", "The cat\nsat"),
    ("<nav>menu</nav><article><h1>A</h1>b\r\nc<DIV class='x>y'>d</div> &nbsp;<li>e", "A\nb  c\nd\ne"),
    ("<head><title>no</title></head><body>in &amp; &eacute;&#33;</body>out", "in & é!"),
    ("<article>a<script>var t = '</p>';</script><style>p{}</style><!-- <p> -->b</article>c<article>d</article>", "ab\nd"),
    ("<article>a<article>b</article>c</article>d", "a\nb\nc"),
    ("<article/>open<!-- to the end", "open"), ("no markup < at all", "no markup < at all"), ("", ""), ("<article></article>x", ""),
])
def test_text_of_a_page(html, text):
    assert page_text(html) == text
