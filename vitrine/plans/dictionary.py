"""The data dictionary: every published table with its source, columns, types and descriptions.

Only what is listed here gets published. The loads take these columns from the source and write
the descriptions into the files, and the schema check compares the sources with this list.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# GPS columns that are not published.
GPS_WITHHELD = ("flag_em_operacao", "flag_trajeto_correto", "flag_trajeto_correto_hist", "status")
# Ticket column that is not published (free text with personal data).
TICKET_WITHHELD = ("descricao",)


@dataclass(frozen=True)
class Publication:
    """A published table. ``columns`` maps "name type" to a description, in published order.

    ``renamed`` maps published names to those of the source. ``typed_from_text`` marks a source
    that delivers text only; ``derived`` columns are computed by the load.
    """

    source: str
    description: str
    columns: dict[str, str]
    withheld: tuple[str, ...] = ()
    renamed: dict[str, str] = field(default_factory=dict)
    typed_from_text: bool = False
    derived: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(", ".join(self.columns))

    @property
    def comments(self) -> dict[str, str]:
        return {column.split()[0]: text for column, text in self.columns.items()}

    @property
    def source_columns(self) -> list[str]:
        return [self.renamed.get(name, name) for name in self.comments if name not in self.derived]


_GPS = {
    "modo string": "Transport mode: ONIBUS for city buses, BRT for the rapid bus corridors.",
    "timestamp_gps timestamp_ntz": "Local time at which the vehicle took the position.",
    "data date": "Day of the position.",
    "hora string": "Time of day of the position.",
    "id_veiculo string": "Number painted on the vehicle.",
    "servico string": "Line that the vehicle reports to be serving.",
    "latitude double": "Latitude in decimal degrees.",
    "longitude double": "Longitude in decimal degrees.",
    "velocidade_instantanea double": "Speed the vehicle reports, in km/h.",
    "versao string": "Version of the treatment the row went through.",
    "timestamp_captura timestamp_ntz": "Local time at which the position was received.",
}
_INCIDENTS = {
    "id_evento string": "Identifier of the incident.",
    "data_inicio timestamp_ntz": "Local time at which the incident was opened.",
    "data_fim timestamp_ntz": "Local time at which it was closed; empty while it is open.",
    "bairro string": "Neighbourhood of the incident.",
    "id_pop string": "Operating procedure that applies to this kind of incident.",
    "status string": "Whether the incident is open or closed.",
    "gravidade string": "Severity given by the operations centre.",
    "prazo string": "How long the solution is expected to take: short, medium or long.",
    "latitude double": "Latitude in decimal degrees.",
    "longitude double": "Longitude in decimal degrees.",
    "descricao string": "What happened, in the operator's words.",
    "tipo string": "Kind of record: primary or secondary incident.",
    "data_particao date": "Day the incident was opened.",
    "data_atualizacao timestamp_ntz": "Local time of the last change to the record.",
}
_MOVEMENTS = {
    "id_aluno string": "Identifier of the student.",
    "ano bigint": "School year.",
    "id_escola string": "Identifier of the school.",
    "id_turma string": "Identifier of the class.",
    "data_movimentacao date": "Day of the movement.",
    "tipo_movimentacao string": "Kind of movement: enrolment, change of class, transfer or dropping out.",
    "nome string": "Name of the student.",
    "data_nascimento date": "Date of birth.",
    "sexo string": "Sex in the school's records.",
    "deficiencia boolean": "Whether the student has a registered disability.",
    "cpf string": "Tax number of the student.",
    "matricula string": "Enrolment number.",
    "data_particao date": "Day by which the row is filed.",
}

PUBLICATIONS = {
    "subsidy_days": Publication("sumario_servico_dia", "Subsidy per bus line and day, with the kilometres it is paid for.", {
        "data date": "Day of service.",
        "consorcio string": "Consortium that runs the line.",
        "servico string": "Bus line.",
        "viagens bigint": "Trips completed on the day.",
        "km_apurada double": "Kilometres run in completed trips.",
        "km_planejada double": "Kilometres planned for the day.",
        "perc_km_planejada double": "Kilometres run as a percentage of those planned.",
        "valor_subsidio_pago decimal(38,9)": "Subsidy paid, in reais.",
        "valor_penalidade decimal(38,9)": "Penalty for running too little, in reais; 0 without a penalty.",
    }),
    "planned_trips": Publication("viagem_planejada", "Daily plan of every bus line and direction, with its route.", {
        "data date": "Day of service.",
        "servico string": "Bus line.",
        "vista string": "Destinations shown on the bus.",
        "consorcio string": "Consortium that runs the line.",
        "sentido string": "Direction: outward (I), return (V) or circular (C).",
        "distancia_planejada double": "Length of one trip in kilometres.",
        "distancia_total_planejada double": "Kilometres planned for the line, direction and period.",
        "inicio_periodo timestamp_ntz": "Local time at which the planned period starts.",
        "fim_periodo timestamp_ntz": "Local time at which the planned period ends.",
        "trip_id string": "Trip of the timetable that serves as model.",
        "shape_id string": "Identifier of the route.",
        "data_shape date": "Day from which the route is valid.",
        "shape string": "Route as a line of longitudes and latitudes, in well-known text.",
        "start_pt string": "First point of the route, in well-known text.",
        "end_pt string": "Last point of the route, in well-known text.",
    }),
    "completed_trips": Publication("viagem_completa", "Bus trips that were recognised as complete.", {
        "data date": "Day of service.",
        "consorcio string": "Consortium that runs the line.",
        "id_empresa string": "Identifier of the bus company.",
        "id_veiculo string": "Number painted on the vehicle.",
        "id_viagem string": "Identifier of the trip.",
        "servico string": "Line that the vehicle reported.",
        "shape_id string": "Identifier of the route.",
        "sentido string": "Direction: outward (I), return (V) or circular (C).",
        "datetime_partida timestamp_ntz": "Local time of departure.",
        "datetime_chegada timestamp_ntz": "Local time of arrival.",
        "tempo_viagem bigint": "Length of the trip in minutes.",
        "distancia_planejada double": "Planned length of the trip in kilometres.",
        "versao_modelo string": "Version of the treatment that recognised the trip.",
    }, renamed={"servico": "servico_informado"}),
    "bus_gps": Publication("posicao_gps", "Positions of city buses.", _GPS, GPS_WITHHELD),
    "brt_gps": Publication("posicao_gps", "Positions of buses on the rapid corridors.", _GPS, GPS_WITHHELD),
    "incidents_append": Publication("ocorrencia", "City incidents as they stood when they were first published.", _INCIDENTS),
    "incidents_upsert": Publication("ocorrencia", "City incidents, one row each, brought up to date.", _INCIDENTS),
    "tickets": Publication("chamado", "Requests of citizens to the city's service line.", {
        "id_chamado string": "Identifier of the request.",
        "data_inicio timestamp_ntz": "Local time at which the request was opened.",
        "data_fim timestamp_ntz": "Local time at which it was closed; empty while it is open.",
        "id_bairro string": "Identifier of the neighbourhood.",
        "id_territorialidade string": "Identifier of the district that handles the request.",
        "id_logradouro string": "Identifier of the street.",
        "numero_logradouro bigint": "House number.",
        "id_unidade_organizacional string": "Identifier of the office in charge.",
        "nome_unidade_organizacional string": "Name of the office in charge.",
        "id_unidade_organizacional_mae string": "Identifier of the body the office belongs to.",
        "unidade_organizadional_ouvidoria bigint": "1 if the office is an ombudsman's, 0 if not.",
        "categoria string": "Category: service, information, complaint and so on.",
        "id_tipo string": "Identifier of the type of request.",
        "tipo string": "Type of request.",
        "id_subtipo string": "Identifier of the subtype.",
        "subtipo string": "Subtype of request.",
        "status string": "Step that the request has reached.",
        "longitude double": "Longitude in decimal degrees.",
        "latitude double": "Latitude in decimal degrees.",
        "data_real_diagnostico timestamp_ntz": "Local time at which the case was assessed on site.",
        "tempo_prazo bigint": "Time allowed for the request, in the unit beside it.",
        "prazo_unidade string": "Unit of the time allowed: days (D) or hours (H).",
        "prazo_tipo string": "What the time allowed counts from: the assessment (D) or the opening (F).",
        "situacao string": "Whether the request is closed.",
        "tipo_situacao string": "How the request was settled.",
        "justificativa_status string": "Reason given for the status.",
        "reclamacoes bigint": "Complaints about the handling of the request.",
        "data_particao date": "Day by which the row is filed.",
        "data_extracao timestamp_ntz": "Local time at which the row was taken from the service line's system.",
    }, TICKET_WITHHELD),
    "rain_readings": Publication("leitura_chuva", "Rain measured by the city's gauges every 15 minutes.", {
        "primary_key string": "Key of the reading: station and time.",
        "id_estacao string": "Identifier of the gauge.",
        "data_particao date": "Day of the reading.",
        "horario string": "Time of day of the reading.",
        "acumulado_chuva_15_min double": "Rain in the 15 minutes before, in mm.",
        "data_carga timestamp_ntz": "Local time at which the reading was received.",
    }),
    "satellite_cells": Publication("celula_satelite", "Rain rates over the city estimated from satellite images.", {
        "primary_key string": "Key of the estimate: cell and time.",
        "latitude double": "Latitude of the cell's centre in decimal degrees.",
        "longitude double": "Longitude of the cell's centre in decimal degrees.",
        "rrqpe double": "Estimated rain rate in mm per hour.",
        "data_particao date": "Day of the image.",
        "horario string": "Time of day of the image.",
        "data_carga timestamp_ntz": "Local time at which the image was received.",
    }),
    "weather_readings": Publication("meteorologia_bruta", "Readings of the weather stations.", {
        "id_estacao string": "Identifier of the station.",
        "data_hora timestamp_ntz": "Local time of the reading.",
        "temperatura double": "Air temperature in degrees Celsius.",
        "umidade bigint": "Relative humidity in percent.",
        "pressao double": "Air pressure in hPa.",
        "velocidade_vento double": "Wind speed as delivered by the station.",
        "direcao_vento bigint": "Direction the wind comes from, in degrees.",
        "precipitacao double": "Rain in mm.",
        "id_sensor bigint": "Identifier of the sensor.",
        "geometria string": "Place of the station, in well-known text.",
        "data_particao date": "Day of the reading.",
    }, renamed={"precipitacao": "chuva"}, typed_from_text=True, derived=("data_particao",)),
    "attendance": Publication("frequencia", "Attendance of students per subject and marking period.", {
        "id_escola string": "Identifier of the school.",
        "id_turma string": "Identifier of the class.",
        "turma string": "Name of the class.",
        "id_aluno string": "Identifier of the student.",
        "id_coc string": "Marking period, named after the class council that closes it.",
        "data_inicio date": "First day of the period.",
        "data_fim date": "Last day of the period.",
        "dias_letivos bigint": "School days in the period.",
        "tempos_letivos bigint": "Lessons in the period.",
        "faltas_global bigint": "Absences over all subjects.",
        "id_disciplina string": "Identifier of the subject.",
        "disciplina string": "Name of the subject.",
        "faltas_disciplina bigint": "Lessons of the subject that the student missed.",
        "carga_horaria_semanal bigint": "Lessons of the subject per week.",
        "data_particao date": "Day by which the row is filed.",
    }),
    "student_movements": Publication("movimentacao_aluno", "Enrolments, changes of class, transfers and departures of students.", _MOVEMENTS),
    "masked_movements": Publication("movimentacao_aluno", "Student movements with names and personal numbers masked.", _MOVEMENTS),
    "stations": Publication("estacao", "Rain-gauge and weather stations of the city, one row per station.", {
        "id_estacao string": "Station identifier.",
        "nome_estacao string": "Station name.",
        "rede string": "Network: pluviometrica (rain gauges) or meteorologica (weather).",
        "fonte string": "Agency that runs the station.",
        "latitude double": "Latitude in decimal degrees.",
        "longitude double": "Longitude in decimal degrees.",
        "cota double": "Altitude in metres.",
        "x double": "UTM easting in metres.",
        "y double": "UTM northing in metres.",
        "endereco string": "Street address.",
        "situacao string": "Operating status.",
        "data_inicio_operacao date": "Date the station started operating.",
        "data_atualizacao date": "Date the record was last updated.",
    }),
}
