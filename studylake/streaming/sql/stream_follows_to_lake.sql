SELECT followed_at AS FollowDate, student_id AS StudentId, subject_id AS SubjectId
FROM follow_records
