SELECT id, name, area_code, iso_code, seq FROM $provinces
