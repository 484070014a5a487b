"""Which licences belong to the same person, and to which driver of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.linkage import connected_groups, similar_names, tidy_name

# Edits by which two spellings of one name may differ.
NAME_EDITS = 2


def driver_identity(raw_licences: DataFrame, raw_drivers: DataFrame) -> DataFrame:
    """The person behind each licence, as their lowest licence, and that person's lowest driver id.

    Records match if they share the date of birth and nearly the name.  A driver's
    records of all deliveries belong together, whatever they say.  A person is all
    records that matches connect.  A record without name or date of birth matches
    none.
    """
    full_name = tidy_name(F.concat_ws(" ", "name.forename", "name.surname"))
    licences = raw_licences.select(F.col("licenceId").alias("licence_id"), tidy_name(F.col("holder")).alias("name"), "dob")
    drivers = raw_drivers.select(F.col("driverId").alias("driver_id"), full_name.alias("name"), "dob").dropna().distinct()
    spelled = licences.select("name", "dob").dropna().union(drivers.select("name", "dob")).distinct()

    # Names and drivers are nodes; what a name's node holds can't be taken for a driver's.
    def node(name: str):
        return F.struct(F.lit(None).cast("long").alias("driver_id"), F.col("dob"), F.col(name).alias("name"))

    of_driver = F.struct("driver_id", F.lit(None).cast("date").alias("dob"), F.lit(None).cast("string").alias("name"))
    pairs = similar_names(spelled, "dob", "name", NAME_EDITS).withColumnRenamed("block", "dob")
    groups = connected_groups(
        pairs.select(node("a").alias("a"), node("b").alias("b"))
        .union(drivers.select(of_driver.alias("a"), node("name").alias("b")))
        .union(spelled.select(node("name").alias("a"), node("name").alias("b"))))
    known = groups.where("node.driver_id IS NOT NULL").groupBy("group").agg(F.min("node.driver_id").alias("driver_id"))
    found = licences.withColumn("node", F.when(F.col("name").isNotNull() & F.col("dob").isNotNull(), node("name"))).join(
        groups, "node", "left")
    persons = found.groupBy("group").agg(F.min("licence_id").alias("person_id")).where("group IS NOT NULL")
    return found.join(persons, "group", "left").join(known, "group", "left").select(
        "licence_id", F.coalesce("person_id", "licence_id").alias("person_id"), "driver_id")
