FROM $interest_cells WHERE flag = 1
