"""Jobs over contact leads and the staff's status changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hidrored.functions.time import parse_instant
from hidrored.operators import leads as ld
from hidrored.plans.common import Inputs, materialize
from hidrored.sources import schemas
from hidrored.sources.store import read_appends, write_version

LEAD_COLUMNS = ["id", "nombre", "email", "empresa", "interes", "mensaje", "status",
                "fecha_registro"]


def apply_lead_defaults(spark: SparkSession, data_dir: str, *,
                        load_instant: str | datetime) -> DataFrame:
    """Stored defaults on every lead row: status Nuevo and the load time at UTC-6."""
    leads = Inputs(spark, data_dir).table("leads", "id", "status", "fecha_registro")
    return ld.with_defaults(leads, parse_instant(load_instant)).select(
        "id", "status", "fecha_registro")


STATUS_SQL = """CASE WHEN status IS NULL OR trim(status) = '' THEN 'Nuevo'
     WHEN lower(trim(status)) = 'nuevo' THEN 'Nuevo'
     WHEN lower(trim(status)) = 'en seguimiento' THEN 'En Seguimiento'
     WHEN lower(trim(status)) = 'atendido' THEN 'Atendido'
     ELSE trim(status) END"""

APPLY_LEAD_DEFAULTS_SQL = f"""
SELECT id, {STATUS_SQL} AS status,
       coalesce(fecha_registro, TIMESTAMP '{{load_instant}}' - INTERVAL 6 HOUR) AS fecha_registro
FROM leads
"""


def ingest_leads(spark: SparkSession, data_dir: str, *,
                 load_instant: str | datetime) -> DataFrame:
    """Validate submissions, apply defaults and append accepted leads to the leads table.

    Rejected submissions are written to ``leads_quarantine``. The leads table
    is an append log: each run appends one committed version holding the
    accepted rows whose id is not stored yet, so a rerun adds no lead twice.
    Returns the accepted submissions.
    """
    inp = Inputs(spark, data_dir)
    accepted, rejected = ld.split_submissions(inp.table("leads"), parse_instant(load_instant))
    write_version(rejected, inp.store("leads_quarantine"))
    target = inp.store("leads")
    staged = materialize(inp, accepted.select(*LEAD_COLUMNS), "leads_staged")
    stored = read_appends(spark, target, schemas.LEADS)
    new_rows = staged if stored is None else staged.join(stored.select("id"), "id", "left_anti")
    write_version(new_rows, target)
    return staged


INGEST_LEADS_SQL = f"""
SELECT id, nombre, email, empresa, interes, mensaje, {STATUS_SQL} AS status,
       coalesce(fecha_registro, TIMESTAMP '{{load_instant}}' - INTERVAL 6 HOUR) AS fecha_registro
FROM leads
WHERE nombre IS NOT NULL AND trim(nombre) <> '' AND email IS NOT NULL AND trim(email) <> ''
"""


def _current_status(inp: Inputs) -> DataFrame:
    return ld.current_status(inp.table("leads", "id", "status"), inp.table("lead_status_changes"))


def apply_lead_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead's status after the latest valid posted change.

    Writes the updated leads table as a new version under ``leads_versions``
    (the previous versions stay) and the rejected changes to
    ``lead_status_changes_rejected``.
    """
    inp = Inputs(spark, data_dir)
    _, rejected = ld.valid_changes(inp.table("lead_status_changes"), inp.table("leads", "id"))
    write_version(rejected, inp.store("lead_status_changes_rejected"))
    current = _current_status(inp)
    updated = (inp.table("leads").drop("status")
               .join(current.select("id", "status"), "id", "left")
               .select(*LEAD_COLUMNS))
    write_version(updated, inp.store("leads_versions"))
    return current


LEAD_STATUS_CTE = f"""changes AS (
    SELECT DISTINCT c.change_id, c.lead_id, c.fecha_cambio,
           CASE lower(trim(c.nuevo_estatus)) WHEN 'nuevo' THEN 'Nuevo'
                WHEN 'en seguimiento' THEN 'En Seguimiento'
                WHEN 'atendido' THEN 'Atendido' END AS status
    FROM lead_status_changes c
),
valid AS (
    SELECT * FROM changes WHERE status IS NOT NULL AND lead_id IN (SELECT id FROM leads)
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY fecha_cambio DESC, change_id DESC) = 1
),
current AS (
    SELECT l.id, coalesce(v.status, trim(l.status), 'Nuevo') AS status,
           v.fecha_cambio
    FROM leads l LEFT JOIN valid v ON v.lead_id = l.id
)"""

APPLY_LEAD_STATUS_CHANGES_SQL = f"WITH {LEAD_STATUS_CTE} SELECT * FROM current"


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of leads per current status."""
    return ld.funnel(_current_status(Inputs(spark, data_dir)))


LEAD_FUNNEL_SQL = f"""
WITH {LEAD_STATUS_CTE}
SELECT CASE status WHEN '' THEN 'Nuevo' ELSE status END AS status, count(*)::BIGINT AS leads
FROM current GROUP BY 1
"""


def first_lead_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each contact address (trimmed, lower case), its first lead and the lead count."""
    return ld.first_by_email(Inputs(spark, data_dir).table("leads", "id", "nombre", "email"))


FIRST_LEAD_BY_EMAIL_SQL = """
WITH e AS (
    SELECT lower(trim(email)) AS email_norm, id, nombre FROM leads
    WHERE email IS NOT NULL AND trim(email) <> ''
)
SELECT email_norm, min(id) AS id, first(nombre ORDER BY id) AS nombre,
       count(*)::BIGINT AS envios
FROM e GROUP BY email_norm
"""
