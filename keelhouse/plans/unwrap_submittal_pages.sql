-- One row per record of every landed submittal page.
SELECT query_locator, page_no, landed_at,
       r.Id, r.Name, r.CreatedById, r.Job__c, r.Account__c, r.Rejection_Notes__c, r.Rejection_Notification__c,
       r.Status__c, r.Submittal_Contact_Owner__c, r.Submittal__c, r.Submitted_By__c, r.Number_of_Days_in_Stage__c,
       r.Stage__c, r.Stage_Start_Date__c, r.Stage_End_Date__c, r.CreatedDate, r.CreatedDate__c
FROM (SELECT query_locator, page_no, landed_at, unnest(records) AS r FROM submittal_pages)
