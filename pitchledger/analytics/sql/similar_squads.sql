SELECT * FROM ${squad_overlaps} WHERE entry_a < entry_b AND similarity >= 0.6
