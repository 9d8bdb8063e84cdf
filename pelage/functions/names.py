"""File-name rules: which entries are images, their label and their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions an image file must end with, compared case-sensitively.
IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png")

# Label of a labelled file: 0 (cat) when its lower-cased name starts with the
# prefix, otherwise 1 (dog). Unlabelled files carry the placeholder label.
CAT_PREFIX = "cat"
CAT, DOG, UNLABELLED = 0, 1, -1


def is_image_name(name: Column, suffixes=IMAGE_SUFFIXES) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def label_from_name(name: Column, prefix: str = CAT_PREFIX) -> Column:
    return F.when(F.lower(name).startswith(prefix), F.lit(CAT)).otherwise(F.lit(DOG)).cast("int")


def id_from_name(name: Column) -> Column:
    """The name without its last extension: the text before the last '.'.

    A name without a dot is its own id.
    """
    return F.when(F.locate(".", name) > 0,
                  F.regexp_extract(name, r"(?s)^(.*)\.", 1)).otherwise(name)
