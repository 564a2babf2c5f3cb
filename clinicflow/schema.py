"""Declared schemas, keys and links of the twelve warehouse tables.

Every table is read under the schema declared here, never an inferred one.
The first column of each table is its primary key.  Ids are 64-bit, money is
whole currency units held in a long, and date columns ending in ``_date_id``
are opaque keys into ``calendar_day``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    fact: bool
    # Column names of the relational export the tables come from, mapped to ours, so
    # that exports written under the old names load without a rename step.
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "appointment",
            (
                ("appointment_id", L), ("patient_id", L), ("doctor_specialty_id", L),
                ("facility_id", L), ("scheduled_date_id", L), ("attended_date_id", L),
                ("requested_date_id", L), ("reason_id", L), ("prescription_id", L),
                ("status", S), ("scheduled_time", S), ("attended_time", S),
                ("recorded_at", TS),
            ),
            fact=True,
            aliases={
                "Id_Turno": "appointment_id", "Id_Paciente": "patient_id",
                "Id_EspMedico": "doctor_specialty_id", "Id_Dependencia": "facility_id",
                "FechaTurno": "scheduled_date_id", "FechaAtencion": "attended_date_id",
                "FechaSolicitud": "requested_date_id", "Id_Motivo": "reason_id",
                "Id_Receta": "prescription_id", "EstadoTurno": "status",
                "HoraTurno": "scheduled_time", "HoraAtencion": "attended_time",
            },
        ),
        TableSpec(
            "prescription",
            (("prescription_id", L), ("prescribed_date_id", L)),
            fact=True,
            aliases={"Id_Receta": "prescription_id", "Id_FechaReceta": "prescribed_date_id"},
        ),
        TableSpec(
            "prescription_line",
            (("line_id", L), ("prescription_id", L), ("medication_id", L), ("price", L)),
            fact=True,
            aliases={
                "Id_Indicacion": "line_id", "Id_Receta": "prescription_id",
                "Id_Medicamento": "medication_id", "PrecioMedicamento": "price",
            },
        ),
        TableSpec(
            "payment",
            (("payment_id", L), ("prescription_id", L), ("paid_date_id", L), ("amount", L)),
            fact=True,
            aliases={
                "Id_Pago": "payment_id", "Id_Receta": "prescription_id",
                "Id_FechaPago": "paid_date_id", "Monto": "amount",
            },
        ),
        TableSpec(
            "patient",
            (
                ("patient_id", L), ("locality_id", L), ("first_name", S),
                ("last_name", S), ("birth_date_id", L), ("insured", B),
            ),
            fact=True,
            aliases={
                "Nro_Documento": "patient_id", "Id_Localidad": "locality_id",
                "Nombre": "first_name", "Apellido": "last_name",
                "FechaNacimiento": "birth_date_id", "TieneOS": "insured",
            },
        ),
        TableSpec(
            "calendar_day",
            (("date_id", L), ("day", I), ("month", I), ("year", I)),
            fact=False,
            aliases={"Id_Fecha": "date_id", "Dia": "day", "Mes": "month", "Año": "year"},
        ),
        TableSpec(
            "specialty",
            (("specialty_id", L), ("specialty", S)),
            fact=False,
            aliases={"Id_Especialidad": "specialty_id", "NombreEspecialidad": "specialty"},
        ),
        TableSpec(
            "doctor_specialty",
            (("doctor_specialty_id", L), ("doctor_id", L), ("specialty_id", L)),
            fact=False,
            aliases={
                "Id_EspMedico": "doctor_specialty_id", "Documento": "doctor_id",
                "Id_Especialidad": "specialty_id",
            },
        ),
        TableSpec(
            "facility",
            (("facility_id", L), ("locality_id", L), ("facility", S)),
            fact=False,
            aliases={
                "Id_Dependencia": "facility_id", "Id_Localidad": "locality_id",
                "NombreDependencia": "facility",
            },
        ),
        TableSpec(
            "locality",
            (("locality_id", L), ("locality", S), ("postal_code", S)),
            fact=False,
            aliases={"Id_Localidad": "locality_id", "NombreLocalidad": "locality", "CP": "postal_code"},
        ),
        TableSpec(
            "medication",
            (("medication_id", L), ("medication", S), ("current_price", L)),
            fact=False,
            aliases={
                "Id_Medicamento": "medication_id", "NombreMedicamento": "medication",
                "PrecioActual": "current_price",
            },
        ),
        TableSpec(
            "cancellation_reason",
            (("reason_id", L), ("reason", S)),
            fact=False,
            aliases={"Id_Motivo": "reason_id", "NombreMotivo": "reason"},
        ),
    ]
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)


@dataclass(frozen=True)
class Link:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    declared: bool = True

    @property
    def severity(self) -> str:
        return "error" if self.declared else "warning"


# Foreign keys between the tables.  The scheduled and attended dates of an
# appointment have no declared link, so they only warn.
LINKS: tuple[Link, ...] = (
    Link("appointment", "patient_id", "patient", "patient_id"),
    Link("appointment", "doctor_specialty_id", "doctor_specialty", "doctor_specialty_id"),
    Link("appointment", "facility_id", "facility", "facility_id"),
    Link("appointment", "reason_id", "cancellation_reason", "reason_id"),
    Link("appointment", "prescription_id", "prescription", "prescription_id"),
    Link("prescription_line", "prescription_id", "prescription", "prescription_id"),
    Link("payment", "prescription_id", "prescription", "prescription_id"),
    Link("appointment", "requested_date_id", "calendar_day", "date_id"),
    Link("prescription", "prescribed_date_id", "calendar_day", "date_id"),
    Link("payment", "paid_date_id", "calendar_day", "date_id"),
    Link("patient", "birth_date_id", "calendar_day", "date_id"),
    Link("prescription_line", "medication_id", "medication", "medication_id"),
    Link("doctor_specialty", "specialty_id", "specialty", "specialty_id"),
    Link("patient", "locality_id", "locality", "locality_id"),
    Link("facility", "locality_id", "locality", "locality_id"),
    Link("appointment", "scheduled_date_id", "calendar_day", "date_id", declared=False),
    Link("appointment", "attended_date_id", "calendar_day", "date_id", declared=False),
)

# Every column that holds a calendar_day key.
DATE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("appointment", "scheduled_date_id"),
    ("appointment", "attended_date_id"),
    ("appointment", "requested_date_id"),
    ("prescription", "prescribed_date_id"),
    ("payment", "paid_date_id"),
    ("patient", "birth_date_id"),
)

# Identity document used for patients who could not be identified.
PLACEHOLDER_PATIENT = 99999999
