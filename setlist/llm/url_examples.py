"""A small labelled URL table for the URL filter, for use where no labelled URLs are at hand.

The hosts are built from general words: topics of gambling, adult, spam and advertising sites are
blocked, everyday topics are allowed. Both kinds get the same additions and paths, so that only
the topic tells them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BLOCKED_TOPICS = (
    "casino poker roulette slots jackpot sportsbet bets lottery gamble bingo "
    "adult porn xxx sex escort webcam nude hookup "
    "pills viagra cialis steroids replica spam clickbait linkfarm malware phish warez keygen "
    "ads adserver tracker popunder banner"
).split()
ALLOWED_TOPICS = (
    "library museum weather garden harbour school science history kitchen recipes mountain railway "
    "orchestra theatre university hospital council village forest river bicycle football chess "
    "painting pottery cooking hiking sailing language dictionary atlas newspaper radio journal astronomy biology chemistry "
    "physics medicine travel island bridge market bakery nursery charity archive heritage thesaurus "
    "wetter garten schule kirche rathaus zeitung wandern bahnhof verein handwerk gesundheit "
    "bibliotheque musee cuisine jardin theatre histoire montagne journal sante voyage "
    "biblioteca museo cocina escuela ciudad historia viajes salud periodico teatro"
).split()
PLACES = (
    "https://{}.example.com/en/12", "http://www.{}-online.example.org/de/340?page=2",
    "https://best-{}.example.net/fr/77.html", "https://m.{}-club.example.net/es/905/",
)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url`` and ``blocked`` (0 or 1) for every topic at every place."""
    rows = [
        (place.format(topic), blocked)
        for topics, blocked in ((BLOCKED_TOPICS, 1), (ALLOWED_TOPICS, 0))
        for topic in topics for place in PLACES
    ]
    return spark.createDataFrame(rows, "url string, blocked int")
