"""Plain-Python statement of the upload intake rules, used as a brute-force check."""

from __future__ import annotations

import base64
import binascii
import io
import tarfile

ACCEPTED = {"text/plain": "text", "application/x-gzip": "archive"}


def decode(body):
    if body is None:
        return None
    try:
        raw = base64.b64decode(body, validate=True)
    except (binascii.Error, ValueError):
        return None
    return raw if base64.b64encode(raw).decode() == body else None


def members(content):
    kept = {}
    try:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tf:
            for m in tf.getmembers():
                if not m.isreg():
                    continue
                base = m.name.split("/")[-1]
                if base.startswith("._"):
                    continue
                kept.pop(base, None)
                kept[base] = (m.name, tf.extractfile(m).read().decode("utf-8", "replace"))
    except Exception:
        return None
    return kept


def intake(rows):
    """rows: dicts of the upload table.  Returns (landed ids, rejected {id: reason}, bronze {(batch, name): row})."""
    landed, rejected, candidates = set(), {}, []
    for r in rows:
        kind = ACCEPTED.get(r["content_type"])
        content = decode(r["body"])
        if kind is None:
            rejected[r["upload_id"]] = "content_type"
            continue
        if r["file_name"] is None:
            rejected[r["upload_id"]] = "no_name"
            continue
        if content is None:
            rejected[r["upload_id"]] = "bad_body"
            continue
        landed.add(r["upload_id"])
        if kind == "text":
            if not r["file_name"].startswith("._"):
                candidates.append((r, r["file_name"], content.decode("utf-8", "replace")))
            continue
        kept = members(content)
        if kept is None:
            rejected[r["upload_id"]] = "not_archive"
        elif not kept:
            rejected[r["upload_id"]] = "empty_archive"
        else:
            for base, (_, text) in kept.items():
                candidates.append((r, base, text))
    bronze = {}
    for r, name, text in candidates:
        key = (r["batch_id"], name)
        rank = (r["received_at"], r["upload_id"])
        if key not in bronze or rank > bronze[key][0]:
            bronze[key] = (rank, text, r["upload_id"])
    return landed, rejected, {k: (v[1], v[2]) for k, v in bronze.items()}
