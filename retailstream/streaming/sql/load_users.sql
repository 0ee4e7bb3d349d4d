SELECT id, user_level, birthday, gender, $age_group AS age_group, $gender_name AS gender_name FROM $users
