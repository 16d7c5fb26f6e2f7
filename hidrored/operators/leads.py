"""Contact leads: defaults, validation, status changes, funnel and de-duplication."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidrored.functions.time import local_instant_lit
from hidrored.operators.tables import apply_defaults, first_by_key

# Valid lead statuses, in their stored spelling; "Nuevo" is the default.
STATUSES = ("Nuevo", "En Seguimiento", "Atendido")
DEFAULT_STATUS = "Nuevo"


def canonical_status(col: Column) -> Column:
    """The stored spelling when ``col`` trimmed equals a valid status ignoring case, else null."""
    key = F.lower(F.trim(col))
    out = F.lit(None).cast("string")
    for s in reversed(STATUSES):
        out = F.when(key == F.lit(s.lower()), F.lit(s)).otherwise(out)
    return out


def normalize_status(col: Column) -> Column:
    """Trimmed status; null or blank is Nuevo; valid values take their spelling."""
    trimmed = F.trim(col)
    return (F.when(col.isNull() | (trimmed == ""), F.lit(DEFAULT_STATUS))
             .otherwise(F.coalesce(canonical_status(col), trimmed)))


def with_defaults(leads: DataFrame, load_instant: datetime) -> DataFrame:
    """Every column kept; status normalised; missing fecha_registro = load time at UTC-6."""
    normalized = leads.withColumn("status", normalize_status(F.col("status")))
    return apply_defaults(normalized, {"fecha_registro": local_instant_lit(load_instant)})


def is_accepted(nombre: Column, email: Column) -> Column:
    """A submission needs a non-blank name and e-mail address."""
    return (nombre.isNotNull() & (F.trim(nombre) != "")
            & email.isNotNull() & (F.trim(email) != ""))


def split_submissions(leads: DataFrame, load_instant: datetime) -> tuple[DataFrame, DataFrame]:
    """(accepted with defaults applied, rejected) submissions."""
    ok = is_accepted(F.col("nombre"), F.col("email"))
    accepted = with_defaults(leads.where(ok), load_instant)
    rejected = leads.where(~ok).withColumn("motivo", F.lit("nombre_o_email_vacio"))
    return accepted, rejected


def valid_changes(changes: DataFrame, leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) status changes.

    Valid: the new status is a valid value (trimmed, any case) and the lead
    exists. Repeated change rows are copies (equal in every column), so one
    ``distinct`` keeps one of each without a sort.
    """
    distinct = changes.distinct()
    tagged = (distinct.withColumn("status", canonical_status(F.col("nuevo_estatus")))
                      .join(leads.select(F.col("id").alias("lead_id"), F.lit(True).alias("__exists")),
                            "lead_id", "left"))
    reason = (F.when(F.col("status").isNull(), F.lit("estatus_invalido"))
               .when(F.col("__exists").isNull(), F.lit("lead_inexistente")))
    tagged = tagged.withColumn("motivo", reason).drop("__exists")
    valid = tagged.where(F.col("motivo").isNull()).drop("motivo")
    rejected = tagged.where(F.col("motivo").isNotNull()).drop("status")
    return valid, rejected


def current_status(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, status, fecha_cambio) after applying the latest valid change per lead.

    A lead without one keeps its own status as it is spelled, trimmed; null means Nuevo.

    Changes with a valid status are reduced to the latest one per lead
    (max by fecha_cambio, then change_id) with a ``max_by`` aggregate, which
    combines partially on every partition, so a lead with a flood of edits
    costs no more than any other. The left join from ``leads`` then meets at
    most one row per lead, and changes of unknown leads drop out there.
    Repeated change rows are copies and cannot change the latest one.
    """
    valid = (changes.withColumn("status", canonical_status(F.col("nuevo_estatus")))
                    .where(F.col("status").isNotNull()))
    latest = (valid.groupBy("lead_id")
                   .agg(F.max_by(F.struct("status", "fecha_cambio"),
                                 F.struct("fecha_cambio", "change_id")).alias("c")))
    joined = leads.select("id", "status").join(
        latest.withColumnRenamed("lead_id", "id"), "id", "left")
    return joined.select(
        "id",
        F.coalesce(F.col("c.status"), F.trim("status"), F.lit(DEFAULT_STATUS)).alias("status"),
        F.col("c.fecha_cambio").alias("fecha_cambio"))


def funnel(current: DataFrame) -> DataFrame:
    """(status, leads) counts of current statuses; blank means Nuevo."""
    status = F.when(F.col("status") == "", DEFAULT_STATUS).otherwise(F.col("status"))
    return current.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("leads"))


def first_by_email(leads: DataFrame) -> DataFrame:
    """Per normalised address: the smallest-id lead, its name and the number of leads."""
    trimmed = F.trim(F.col("email"))
    email_norm = F.when(trimmed != "", F.lower(trimmed))
    firsts = first_by_key(leads.select("id", "nombre", "email"), email_norm, ["id"],
                          key_name="email_norm", count_name="envios")
    return firsts.select("email_norm", "id", "nombre", "envios")
