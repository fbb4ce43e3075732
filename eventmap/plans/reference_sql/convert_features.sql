WITH s AS (
  SELECT file_name, line_no, md5(line) AS fid,
         list_transform(string_split(line, chr(9)), lambda v: nullif(trim(v), '')) AS f
  FROM export_lines),
p AS (
  SELECT *,
    TRY_CAST(CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN try_strptime(f[2], '%Y%m%d') END AS TIMESTAMP) AS v_dtg,
    CASE WHEN regexp_full_match(f[41], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(f[41] AS DOUBLE) END AS v_x,
    CASE WHEN regexp_full_match(f[40], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(f[40] AS DOUBLE) END AS v_y,
    CASE WHEN regexp_full_match(f[26], '[+-]?[0-9]+') THEN TRY_CAST(f[26] AS INTEGER) END AS v_root,
    CASE WHEN regexp_full_match(f[30], '[+-]?[0-9]+') THEN TRY_CAST(f[30] AS INTEGER) END AS v_quad,
    CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN TRY_CAST(f[32] AS INTEGER) END AS v_ment,
    CASE WHEN regexp_full_match(f[33], '[+-]?[0-9]+') THEN TRY_CAST(f[33] AS INTEGER) END AS v_src,
    CASE WHEN regexp_full_match(f[34], '[+-]?[0-9]+') THEN TRY_CAST(f[34] AS INTEGER) END AS v_art,
    CASE WHEN regexp_full_match(f[31], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(f[31] AS DOUBLE) END AS v_gold,
    CASE WHEN regexp_full_match(f[35], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(f[35] AS DOUBLE) END AS v_tone
  FROM s),
r AS (
  SELECT *,
    CASE WHEN v_dtg IS NULL THEN 'bad_date'
         WHEN v_x IS NULL OR v_y IS NULL OR abs(v_x) > 180 OR abs(v_y) > 90 OR isnan(v_x) OR isnan(v_y) THEN 'bad_point'
         WHEN (f[26] IS NOT NULL AND v_root IS NULL) OR (f[30] IS NOT NULL AND v_quad IS NULL)
           OR (f[32] IS NOT NULL AND v_ment IS NULL) OR (f[33] IS NOT NULL AND v_src IS NULL)
           OR (f[34] IS NOT NULL AND v_art IS NULL) OR (f[31] IS NOT NULL AND v_gold IS NULL)
           OR (f[35] IS NOT NULL AND v_tone IS NULL) THEN 'bad_number' END AS reject_reason
  FROM p)
SELECT file_name, line_no, fid,
  CASE WHEN reject_reason IS NULL THEN f[1] END AS globalEventId,
  CASE WHEN reject_reason IS NULL THEN f[27] END AS eventCode,
  CASE WHEN reject_reason IS NULL THEN f[28] END AS eventBaseCode,
  CASE WHEN reject_reason IS NULL THEN f[29] END AS eventRootCode,
  CASE WHEN reject_reason IS NULL THEN v_root END AS isRootEvent,
  CASE WHEN reject_reason IS NULL THEN f[7] END AS actor1Name,
  CASE WHEN reject_reason IS NULL THEN f[6] END AS actor1Code,
  CASE WHEN reject_reason IS NULL THEN f[8] END AS actor1CountryCode,
  CASE WHEN reject_reason IS NULL THEN f[9] END AS actor1GroupCode,
  CASE WHEN reject_reason IS NULL THEN f[10] END AS actor1EthnicCode,
  CASE WHEN reject_reason IS NULL THEN f[11] END AS actor1Religion1Code,
  CASE WHEN reject_reason IS NULL THEN f[12] END AS actor1Religion2Code,
  CASE WHEN reject_reason IS NULL THEN f[17] END AS actor2Name,
  CASE WHEN reject_reason IS NULL THEN f[16] END AS actor2Code,
  CASE WHEN reject_reason IS NULL THEN f[18] END AS actor2CountryCode,
  CASE WHEN reject_reason IS NULL THEN f[19] END AS actor2GroupCode,
  CASE WHEN reject_reason IS NULL THEN f[20] END AS actor2EthnicCode,
  CASE WHEN reject_reason IS NULL THEN f[21] END AS actor2Religion1Code,
  CASE WHEN reject_reason IS NULL THEN f[22] END AS actor2Religion2Code,
  CASE WHEN reject_reason IS NULL THEN v_quad END AS quadClass,
  CASE WHEN reject_reason IS NULL THEN v_gold END AS goldsteinScale,
  CASE WHEN reject_reason IS NULL THEN v_ment END AS numMentions,
  CASE WHEN reject_reason IS NULL THEN v_src END AS numSources,
  CASE WHEN reject_reason IS NULL THEN v_art END AS numArticles,
  CASE WHEN reject_reason IS NULL THEN v_tone END AS avgTone,
  CASE WHEN reject_reason IS NULL THEN v_dtg END AS dtg,
  CASE WHEN reject_reason IS NULL THEN {'x': v_x, 'y': v_y} END AS geom,
  reject_reason
FROM r
