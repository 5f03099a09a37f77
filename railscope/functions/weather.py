"""Weather classes from stored weather-service answers.

An answer is JSON ``{"HeWeather6": [{"now": {"cond_txt", "wind_dir", "hum", ...}}]}``.
The class is the first precipitation or dust word the condition text
contains; failing that, wind when the wind direction mentions wind; else
clear.  An empty condition gives an empty class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Condition words in match order: rain, snow, hail, floating dust, blowing sand.
CONDITION_WORDS = ("雨", "雪", "冰雹", "浮尘", "扬沙")
WIND = "风"  # wind
CLEAR = "晴"  # clear

_CORRUPT = "_corrupt_record"
RESPONSE_SCHEMA = (
    "struct<HeWeather6: array<struct<now: struct<cond_txt: string, wind_dir: string, hum: string>>>, "
    f"{_CORRUPT}: string>"
)


def parse_response(body: Column) -> Column:
    """``struct(cond_txt, wind_dir, hum)`` read as text; missing members and malformed bodies give ''."""
    parsed = F.from_json(body, RESPONSE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT})
    ok = parsed.isNotNull() & parsed[_CORRUPT].isNull()
    now = F.get(parsed["HeWeather6"], 0)["now"]

    def member(name: str) -> Column:
        return F.when(ok, F.coalesce(now[name], F.lit(""))).otherwise(F.lit(""))

    return F.struct(member("cond_txt").alias("cond_txt"), member("wind_dir").alias("wind_dir"),
                    member("hum").alias("hum"))


def weather_class(cond_txt: Column, wind_dir: Column) -> Column:
    """Weather class from the condition text and wind direction; '' when the condition is empty."""
    expr = F.when(cond_txt == F.lit(""), F.lit(""))
    for word in CONDITION_WORDS:
        expr = expr.when(cond_txt.contains(word), F.lit(word))
    return expr.when(wind_dir.contains(WIND), F.lit(WIND)).otherwise(F.lit(CLEAR))
