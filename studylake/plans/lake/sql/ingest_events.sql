SELECT event_at AS "at",
       record ->> 'Last Accessed Url' AS "Last_Accessed_Url",
       record ->> 'Page Category' AS "Page_Category",
       record ->> 'Page Category 1' AS "Page_Category_1",
       record ->> 'Page Category 2' AS "Page_Category_2",
       record ->> 'Page Category 3' AS "Page_Category_3",
       record ->> 'Page Name' AS "Page_Name",
       record ->> 'browser' AS "browser",
       record ->> 'carrier' AS "carrier",
       record ->> 'city_name' AS "city_name",
       clv_total,
       record ->> 'country' AS "country",
       record ->> 'custom_1' AS "custom_1",
       record ->> 'custom_2' AS "custom_2",
       record ->> 'custom_3' AS "custom_3",
       record ->> 'custom_4' AS "custom_4",
       device_new,
       record ->> 'first-accessed-page' AS "first-accessed-page",
       record ->> 'install_uuid' AS "install_uuid",
       record ->> 'language' AS "language",
       record ->> 'library_ver' AS "library_ver",
       record ->> 'marketing_campaign' AS "marketing_campaign",
       record ->> 'marketing_medium' AS "marketing_medium",
       record ->> 'marketing_source' AS "marketing_source",
       record ->> 'model' AS "model",
       record ->> 'name' AS "name",
       nth,
       record ->> 'os_ver' AS "os_ver",
       record ->> 'platform' AS "platform",
       record ->> 'region' AS "region",
       record ->> 'session_uuid' AS "session_uuid",
       record ->> 'studentId_clientType' AS "studentId_clientType",
       record ->> 'type' AS "type",
       record ->> 'user_type' AS "user_type",
       record ->> 'uuid' AS "uuid",
       year(event_at)::INTEGER AS year, month(event_at)::INTEGER AS month,
       day(event_at)::INTEGER AS day
FROM delivered_clicks
