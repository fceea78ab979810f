"""The risk that a strike damaged the aircraft, learnt from earlier incidents.

Every property of an incident is a word such as `species_id=123`, hashed into a
sparse vector, so new members and missing values need no special treatment.
Damage flags are never among the words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikemart import model

MEMBERS = [key for key in model.FACT_KEY_COLUMNS if key != "date_id"]
SIZES = ["height", "speed", "distance", "fatalities", "injuries"]
STRIKES = [flag for flag in model.PART_FLAG_COLUMNS if not flag.endswith("_damage")]
WORD_SLOTS = 1 << 16
# All that is read of a fact.
FACT_COLUMNS = ["record_id", "incident_date", "aircraft_damage", *MEMBERS, *STRIKES, *SIZES]


def _words() -> Column:
    """What is known of an incident: its members, the parts struck, and measures by order of magnitude."""
    magnitude = lambda c: F.when(F.col(c) > 0, F.floor(F.log2(F.col(c) + 1))).otherwise(F.when(F.col(c).isNotNull(), F.lit(-1)))
    values = {c: F.col(c) for c in MEMBERS + STRIKES} | {c: magnitude(c) for c in SIZES}
    return F.array(*[F.concat(F.lit(f"{c}="), F.coalesce(v.cast("string"), F.lit("missing"))) for c, v in values.items()])


def learn_damage_risk(fact: DataFrame, path: str) -> PipelineModel | None:
    """Fit the model on facts with known aircraft_damage and store it in the new folder `path`; None if there are none."""
    known = fact.where("aircraft_damage IS NOT NULL").select(_words().alias("words"), F.col("aircraft_damage").cast("double").alias("label"))
    if known.isEmpty():
        return None
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS, binary=True)
    # Without standardisation, rare words are held back more than frequent ones.
    machine = LogisticRegression(regParam=0.01, standardization=False, maxIter=50)
    fitted = Pipeline(stages=[hashed, machine]).fit(known)
    fitted.write().save(path)
    return fitted


def damage_risk(fact: DataFrame, fitted: PipelineModel | None) -> DataFrame:
    """record_id and damage_probability of each fact; 0.5 for all when nothing could be learnt."""
    if fitted is None:
        return fact.select("record_id", F.lit(0.5).alias("damage_probability"))
    scored = fitted.transform(fact.select("record_id", _words().alias("words")))
    return scored.select("record_id", vector_to_array("probability")[1].alias("damage_probability"))
