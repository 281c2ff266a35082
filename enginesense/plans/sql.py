"""Building blocks of the SQL statements that restate the jobs' results.

The SQL runs on any engine that reads the same Parquet tables as views under
their table names (it is written for DuckDB) and states independently what
the jobs compute.
"""

# The canonical readings: one row per reading_id, features as double with NaN
# as NULL, label as int.
READINGS_CTE = """
readings AS (
  SELECT reading_id, vehicle_id, recorded_at,
         CAST(Engine_rpm AS DOUBLE) AS Engine_rpm,
         CASE WHEN isnan(Lub_oil_pressure) THEN NULL ELSE Lub_oil_pressure END AS Lub_oil_pressure,
         CASE WHEN isnan(Fuel_pressure) THEN NULL ELSE Fuel_pressure END AS Fuel_pressure,
         CASE WHEN isnan(Coolant_pressure) THEN NULL ELSE Coolant_pressure END AS Coolant_pressure,
         CASE WHEN isnan(lub_oil_temp) THEN NULL ELSE lub_oil_temp END AS lub_oil_temp,
         CASE WHEN isnan(Coolant_temp) THEN NULL ELSE Coolant_temp END AS Coolant_temp,
         CAST(Engine_Condition AS INTEGER) AS Engine_Condition
  FROM engine_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
)"""

# The seven analysed columns of the readings, unpivoted to ("column", value)
# with NULLs dropped.
LONG_CTE = READINGS_CTE + """,
long AS (
  UNPIVOT (SELECT Engine_rpm, Lub_oil_pressure, Fuel_pressure, Coolant_pressure,
                  lub_oil_temp, Coolant_temp, CAST(Engine_Condition AS DOUBLE) AS Engine_Condition
           FROM readings)
  ON Engine_rpm, Lub_oil_pressure, Fuel_pressure, Coolant_pressure, lub_oil_temp,
     Coolant_temp, Engine_Condition
  INTO NAME "column" VALUE value
)"""

# The seven column names, as a one-column table.
NAMES_CTE = """
names AS (
  SELECT * FROM (VALUES ('Engine_rpm'), ('Lub_oil_pressure'), ('Fuel_pressure'),
                        ('Coolant_pressure'), ('lub_oil_temp'), ('Coolant_temp'),
                        ('Engine_Condition')) t("column")
)"""
