FROM $proficiency_cells WHERE proficiency >= 1
