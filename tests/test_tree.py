"""Listing and watching real folder trees, and sizes without pixels."""

import os
import struct
import zlib

import numpy as np
from pelage.sources.tree import tree_entries


def on_disk(root):
    out = {}
    for folder, folders, files in os.walk(root):
        for name in folders:
            out[os.path.relpath(os.path.join(folder, name), root)] = None
        for name in files:
            full = os.path.join(folder, name)
            out[os.path.relpath(full, root)] = os.path.getsize(full)
    return out


def put(root, path, data=b""):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as f:
        f.write(data)


def test_every_entry_is_listed(spark, scratch):
    names = ["a.png", ".hidden", "_part", " blank ", "sub/.x/_y/deep.txt", "sub/é 100%+#?.jpg", "sub/猫"]
    for name in names:
        put(scratch, name, b"x" * len(name))
    os.makedirs(f"{scratch}/empty/er")
    found = {f"{r.folder}/{r.file_name}".lstrip("/"): r.length for r in tree_entries(spark, scratch).collect()}
    assert found == on_disk(scratch) and len(found) == len(names) + 5
    assert tree_entries(spark, f"{scratch}/empty/er").collect() == []
