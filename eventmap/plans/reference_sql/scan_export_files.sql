SELECT file_name, line_no,
  nullif(string_split(line, chr(9))[1], '') AS _c0,
  nullif(string_split(line, chr(9))[2], '') AS _c1,
  nullif(string_split(line, chr(9))[3], '') AS _c2,
  nullif(string_split(line, chr(9))[4], '') AS _c3,
  nullif(string_split(line, chr(9))[5], '') AS _c4,
  nullif(string_split(line, chr(9))[6], '') AS _c5,
  nullif(string_split(line, chr(9))[7], '') AS _c6,
  nullif(string_split(line, chr(9))[8], '') AS _c7,
  nullif(string_split(line, chr(9))[9], '') AS _c8,
  nullif(string_split(line, chr(9))[10], '') AS _c9,
  nullif(string_split(line, chr(9))[11], '') AS _c10,
  nullif(string_split(line, chr(9))[12], '') AS _c11,
  nullif(string_split(line, chr(9))[13], '') AS _c12,
  nullif(string_split(line, chr(9))[14], '') AS _c13,
  nullif(string_split(line, chr(9))[15], '') AS _c14,
  nullif(string_split(line, chr(9))[16], '') AS _c15,
  nullif(string_split(line, chr(9))[17], '') AS _c16,
  nullif(string_split(line, chr(9))[18], '') AS _c17,
  nullif(string_split(line, chr(9))[19], '') AS _c18,
  nullif(string_split(line, chr(9))[20], '') AS _c19,
  nullif(string_split(line, chr(9))[21], '') AS _c20,
  nullif(string_split(line, chr(9))[22], '') AS _c21,
  nullif(string_split(line, chr(9))[23], '') AS _c22,
  nullif(string_split(line, chr(9))[24], '') AS _c23,
  nullif(string_split(line, chr(9))[25], '') AS _c24,
  nullif(string_split(line, chr(9))[26], '') AS _c25,
  nullif(string_split(line, chr(9))[27], '') AS _c26,
  nullif(string_split(line, chr(9))[28], '') AS _c27,
  nullif(string_split(line, chr(9))[29], '') AS _c28,
  nullif(string_split(line, chr(9))[30], '') AS _c29,
  nullif(string_split(line, chr(9))[31], '') AS _c30,
  nullif(string_split(line, chr(9))[32], '') AS _c31,
  nullif(string_split(line, chr(9))[33], '') AS _c32,
  nullif(string_split(line, chr(9))[34], '') AS _c33,
  nullif(string_split(line, chr(9))[35], '') AS _c34,
  nullif(string_split(line, chr(9))[36], '') AS _c35,
  nullif(string_split(line, chr(9))[37], '') AS _c36,
  nullif(string_split(line, chr(9))[38], '') AS _c37,
  nullif(string_split(line, chr(9))[39], '') AS _c38,
  nullif(string_split(line, chr(9))[40], '') AS _c39,
  nullif(string_split(line, chr(9))[41], '') AS _c40,
  nullif(string_split(line, chr(9))[42], '') AS _c41
FROM export_lines
