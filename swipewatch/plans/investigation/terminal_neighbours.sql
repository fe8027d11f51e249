-- Every located terminal with each other terminal within the radius, or once with none.
SELECT here.terminal_id, there.terminal_id AS neighbour_id
FROM terminal_profiles AS here
LEFT JOIN terminal_profiles AS there
  ON there.terminal_id <> here.terminal_id
 AND sqrt(pow(here.x_terminal_id - there.x_terminal_id, 2) + pow(here.y_terminal_id - there.y_terminal_id, 2)) < 5
WHERE isfinite(here.x_terminal_id) AND isfinite(here.y_terminal_id)
