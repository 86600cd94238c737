-- The 27 fields of a reading in order, with their message keys and the digits that their types hold.
SELECT * FROM (VALUES
    (1, 'region', 'REGIAO', 'string', NULL, NULL),
    (2, 'state', 'UF', 'string', NULL, NULL),
    (3, 'station_name', 'ESTACAO', 'string', NULL, NULL),
    (4, 'station_code', 'CODIGO (WMO)', 'string', NULL, NULL),
    (5, 'latitude', 'LATITUDE', 'decimal', 9, 6),
    (6, 'longitude', 'LONGITUDE', 'decimal', 9, 6),
    (7, 'altitude', 'ALTITUDE', 'decimal', 9, 2),
    (8, 'founded', 'DATA DE FUNDACAO', 'string', NULL, NULL),
    (9, 'obs_date', 'Data', 'string', NULL, NULL),
    (10, 'obs_hour', 'Hora_UTC', 'string', NULL, NULL),
    (11, 'rain_mm', 'PRECIPITACAO_TOTAL_HORARIO_mm', 'decimal', 5, 2),
    (12, 'pressure_mb', 'PRESSAO_ATMOSFERICA_NIVEL_ESTACAO_mB', 'decimal', 6, 2),
    (13, 'pressure_max_mb', 'PRESSAO_ATMOSFERICA_MAX_hora_ant_mB', 'decimal', 6, 2),
    (14, 'pressure_min_mb', 'PRESSAO_ATMOSFERICA_MIN_hora_ant_mB', 'decimal', 6, 2),
    (15, 'radiation_kj_m2', 'RADIACAO_GLOBAL_Kj_m2', 'decimal', 7, 2),
    (16, 'temp_air', 'TEMPERATURA_DO_AR_BULBO_SECO_C', 'decimal', 5, 2),
    (17, 'dew_point', 'TEMPERATURA_DO_PONTO_DE_ORVALHO_C', 'decimal', 5, 2),
    (18, 'temp_max', 'TEMPERATURA_MAXIMA_hora_ant_C', 'decimal', 5, 2),
    (19, 'temp_min', 'TEMPERATURA_MINIMA_hora_ant_C', 'decimal', 5, 2),
    (20, 'dew_point_max', 'TEMPERATURA_ORVALHO_MAX_hora_ant_C', 'decimal', 5, 2),
    (21, 'dew_point_min', 'TEMPERATURA_ORVALHO_MIN_hora_ant_C', 'decimal', 5, 2),
    (22, 'humidity_max', 'UMIDADE_REL_MAX_hora_ant_percent', 'int', NULL, NULL),
    (23, 'humidity_min', 'UMIDADE_REL_MIN_hora_ant_percent', 'int', NULL, NULL),
    (24, 'humidity', 'UMIDADE_RELATIVA_DO_AR_horaria_percent', 'int', NULL, NULL),
    (25, 'wind_direction_deg', 'VENTO_DIRECAO_horaria_graus', 'int', NULL, NULL),
    (26, 'wind_gust_ms', 'VENTO_RAJADA_MAXIMA_m_s', 'decimal', 5, 2),
    (27, 'wind_speed_ms', 'VENTO_VELOCIDADE_HORARIA_m_s', 'decimal', 5, 2)
) AS fields (field_no, field_name, key, kind, digits, decimals)
