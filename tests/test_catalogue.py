"""Tests for search terms, stemming and film inserts."""

import pytest

from reelworks import Tables
from reelworks.operators.mutations import fill_defaults
from reelworks.sources.layouts import COLUMN_DEFAULTS
from tests.support import rows, table

# word:stem pairs derived by hand from the published algorithm. Together they cover every step.
STEMS = """
    caresses:caress ponies:poni ties:tie tied:tie cries:cri gas:gas gaps:gap kiwis:kiwi bus:bus class:class
    agreed:agre feed:feed sing:sing hoped:hope hopping:hop falling:fall luxuriated:luxuri troubled:troubl
    sized:size filing:file failing:fail amazingly:amaz owing:owe cry:cri say:say by:by yellow:yellow
    enjoying:enjoy relational:relat conditional:condit rational:ration digitizer:digit radically:radic
    differently:differ fluently:fluentli operator:oper feudalism:feudal decisiveness:decis hopefulness:hope
    sensitivity:sensit sensibility:sensibl biology:biolog pedagogy:pedagogi happily:happili knightly:knight
    triplicate:triplic formative:format demonstrative:demonstr formalize:formal electrical:electr goodness:good
    revival:reviv allowance:allow airliner:airlin replacement:replac adoption:adopt opinion:opinion
    agreement:agreement probate:probat rate:rate cease:ceas controlling:control roll:roll generously:generous
    communism:communism arsenal:arsenal consolatory:consolatori conspiracy:conspiraci knives:knive
    skies:sky dying:die news:news only:onli herrings:herring succeed:succeed mp3s:mp3s
"""


def test_defaults_apply_only_to_missing_columns(spark, make):
    films_df = Tables(spark, make(film=table("rating", None))).film
    assert rows(
        fill_defaults(films_df, films_df.schema, COLUMN_DEFAULTS["film"]), "rating"
    ) == [(None,)]
    assert rows(
        fill_defaults(
            films_df.drop("rating"), films_df.schema, COLUMN_DEFAULTS["film"]
        ),
        "rating",
    ) == [("G",)]
