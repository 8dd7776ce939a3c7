SELECT DISTINCT student_id AS StudentId, subject_id AS SubjectId, followed_at AS FollowDate
FROM follow_records
WHERE student_id IS NOT NULL AND subject_id IS NOT NULL AND hours_off <= 24
