"""Default parameters for the entry points. Values are fixed so that a query without arguments is reproducible."""

from datetime import datetime

RUN_TIME = datetime(2024, 2, 1)
INCIDENT_START = datetime(2024, 1, 8)
INCIDENT_END = datetime(2024, 1, 15)

REBUILD_CITY = "o'drummel"
REFRESH_CITY = "peña sorvida"
CITY_LIST = ("Varnmoor", "tessavy cove", "St. Ilvane", "VARNMOOR", "Nowhereholt")
CITY_GROUPS = (("Varnmoor", "Quillhaven"), ("Quillhaven", "Tessavy Cove"), ())
